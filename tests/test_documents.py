"""Fields of landed documents, and published standings against results.  All documents are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
from matchlake.operators.documents import feed_schema_drift
from matchlake.plans.standings import check_standings


def test_fields_and_types(spark):
    first, last = dt.datetime(2026, 1, 1, 6), dt.datetime(2026, 1, 2, 6)
    bodies = ['{"a": [1, "x", {"b.c": null}], "a": [2, {"b": true}, {"b": false}], "e": {}}', '\ufeff{"a": "1",\r\n"e": {}}',
              '{"a": 1} {"a": 2}', '{"a": NaN}', '{"a": ', "", None]
    docs = spark.createDataFrame([(b, last if i % 2 == 0 else first) for i, b in enumerate(bodies)],
                                 "body string, updated_at timestamp")
    got = {(r.field, r.type): tuple(r)[2:] for r in feed_schema_drift(docs).collect()}
    assert got == {
        ("$", "object"): (2, 2, first, last), ("$.a", "array"): (1, 1, last, last), ("$.a", "string"): (1, 1, first, first),
        ("$.a[]", "number"): (1, 1, last, last), ("$.a[]", "object"): (1, 2, last, last),
        ("$.a[].b", "boolean"): (1, 2, last, last), ("$.e", "object"): (2, 2, first, last)}


def _match(i, home, away, winner, score, status="FINISHED"):
    return {"id": i, "status": status, "homeTeam": {"id": home}, "awayTeam": {"id": away},
            "score": {"winner": winner, "fullTime": {"home": score[0], "away": score[1]}}}


def _row(team, *figures):
    return {"team": {"id": team}} | dict(zip(("playedGames", "points", "goalDifference"), figures))


def test_published_standings_against_results(spark, tmp_path):
    matches = {"data": {"matches": [_match(1, 1, 2, "HOME_TEAM", (2, 0)), _match(2, 3, 4, None, (None, None), "TIMED")]}}

    def standings(*rows, kind="TOTAL"):
        return {"data": {"standings": [{"type": kind, "table": list(rows)}, {"type": "HOME", "table": [_row(1, 9, 9, 9)]}]}}

    good = standings(_row(1, 1, 3, 2), _row(2, 1, "0", -2), _row(3, 0, 0, 0), _row(5, 0, 0, 0))
    made = []

    def land(kind, day, body, generation=1, path="raw/QA1/{0}/year=2026/month=01/day={1}/{0}.json"):
        made.append((path.format(kind, day), generation, body if isinstance(body, str) else json.dumps(body)))

    for day, published in (("01", good), ("02", standings(kind="AWAY")), ("03", standings(_row(1, 1, 3, 2), _row(1, 1, 3, 2))),
                           ("04", standings(_row(None, 1, 3, 2))), ("05", json.dumps(good) + "]"), ("07", good)):
        land("standings", day, published)
        land("matches", day, matches)
    land("matches", "06", matches)
    land("matches", "07", {"data": {"matches": []}}, generation=2)
    land("matches", "08", matches, path="old/{0}/{1}.json")
    landed = spark.createDataFrame(made, "object_path string, generation long, body string")
    got = sorted(tuple(r) for r in check_standings(spark, landed, f"{tmp_path}/rejected").collect())
    assert got == [("QA1", "2026-01-01", *row) for row in [
        (1, 1, 1, 3, 3, 2, 2, True), (2, 1, 1, None, 0, -2, -2, False), (3, 0, 0, 0, 0, 0, 0, True),
        (4, None, 0, None, 0, None, 0, False), (5, 0, 0, 0, 0, 0, 0, True)]]
    rejected = {(r.object_path.split("day=")[1], r.reason) for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert rejected == {("02/standings.json", "no_standings"), ("03/standings.json", "repeated_team_id"),
                        ("04/standings.json", "null_team_id"), ("05/standings.json", "malformed"),
                        ("07/matches.json", "no_matches")}
