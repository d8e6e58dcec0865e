"""Raw zone, JSON documents, processed zone, prefix scan and the cleaning gate."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from matchlake.schemas import ENVELOPE
from matchlake.sources.tables import read_landed_files, read_payloads


def match(mid, utc="2025-08-31T23:30:00Z", status="FINISHED", home=1, away=2, hs=1, as_=0,
          winner="HOME_TEAM"):
    return {"id": mid, "utcDate": utc, "status": status, "matchday": 1, "stage": "REGULAR_SEASON",
            "homeTeam": {"id": home, "name": f"Team {home}", "shortName": f"T{home}"},
            "awayTeam": {"id": away, "name": f"Team {away}", "shortName": f"T{away}"},
            "score": {"winner": winner, "fullTime": {"home": hs, "away": as_},
                      "halfTime": {"home": 0, "away": 0}}}


def envelope(ingested, date, comp="PL", matches=None, source="matchfeed"):
    return {"ingested_at": ingested, "execution_date": date, "source": source,
            "competition": comp, "data": None if matches is None else {"matches": matches}}


def frame(spark, envelopes):
    return spark.createDataFrame(envelopes, ENVELOPE)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="matchlake-test-")


def test_select_matches_bounds_are_inclusive(spark):
    envs = [envelope("2026-06-10T06:00:00", "2026-06-10", matches=[
        match(1, utc="2025-12-01T00:00:00Z"), match(2, utc="2025-12-31T23:59:59Z"),
        match(3, utc="2026-01-01T00:00:00Z"), match(4, utc="TBD")]),
        envelope("2026-06-10T06:00:00", "2026-06-10", comp="AA1", matches=[match(5)])]
    from matchlake.operators.flatten import explode_matches, select_matches
    kept = select_matches(frame(spark, envs), "PL", "2025-12-01", "2025-12-31")
    assert sorted(r.m.id for r in explode_matches(kept).collect()) == [1, 2]
    unbounded = select_matches(frame(spark, envs), "PL")
    assert sorted(r.m.id for r in explode_matches(unbounded).collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("read", [read_payloads, read_landed_files])
def test_rows_that_hold_whole_seasons_are_decoded_few_at_a_time(spark, sf_small, read):
    size = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.unset(size)
    read(spark, sf_small)
    assert int(spark.conf.get(size)) <= 128
