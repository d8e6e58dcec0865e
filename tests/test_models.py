"""The warehouse models on a hand-computed mini league and on edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchlake.functions import kickoff_ts
from matchlake.operators.league import league_rank
from matchlake.plans import models
from matchlake.schemas import RAW_MATCHES
from matchlake.sources import catalog

OLD = "2026-06-09T06:00:00"
NEW = "2026-06-10T06:00:00.123456"


def raw_row(ingested, match_id, home, away, status, hs=None, as_=None, winner=None,
            home_name=None, away_name=None, execution_date=None):
    result = {"HOME_TEAM": "WIN", "AWAY_TEAM": "LOSS", "DRAW": "DRAW"}.get(winner, "UNKNOWN")
    total = hs + as_ if hs is not None and as_ is not None else None
    return (ingested, execution_date or ingested[:10], match_id, "2025-08-16T15:00:00Z", status, 1,
            "REGULAR_SEASON", home, home_name or f"Team {home}", f"T{home}", away,
            away_name or f"Team {away}", f"T{away}", hs, as_,
            None if hs is None else hs // 2, None if as_ is None else as_ // 2, winner,
            dt.datetime(2025, 8, 16, 15), total, result)


# The mini league: old and new snapshots with a correction, a late finish, a
# cancellation, a one-sided team and a finished match without scores.
MINI = [
    raw_row(OLD, 1, 1, 2, "FINISHED", 1, 0, "HOME_TEAM"),
    raw_row(OLD, 2, 3, 4, "TIMED"),
    raw_row(OLD, 7, 2, 3, "FINISHED", 1, 1, "DRAW"),
    raw_row(NEW, 1, 1, 2, "FINISHED", 2, 0, "HOME_TEAM"),
    raw_row(NEW, 2, 3, 4, "FINISHED", 3, 1, "HOME_TEAM"),
    raw_row(NEW, 3, 2, 1, "FINISHED", 1, 1, "DRAW"),
    raw_row(NEW, 4, 4, 3, "FINISHED", 2, 2, "DRAW"),
    raw_row(NEW, 5, 5, 4, "FINISHED", 1, 0, "HOME_TEAM"),
    raw_row(NEW, 6, 1, 3, "SCHEDULED"),
    raw_row(NEW, 7, 2, 3, "CANCELLED"),
    raw_row(NEW, 8, 4, 2, "FINISHED"),
]

EXPECTED_TABLE = [
    # team, home, away, total, points, scored, conceded, difference, position
    (1, 1, 1, 2, 4, 3, 1, 2, 1),
    (3, 1, 1, 2, 4, 5, 3, 2, 1),
    (2, 1, 2, 3, 1, 1, 3, -2, 3),
    (4, 2, 2, 4, 1, 3, 6, -3, 4),
]


@pytest.fixture(scope="module")
def mini(spark):
    return spark.createDataFrame(MINI, RAW_MATCHES)


def test_mini_league_table(mini):
    built = models.build_models(mini)
    assert built["stg_matches"].count() == 8
    assert sorted(r.match_id for r in built["fct_matches"].collect()) == [1, 2, 3, 4, 5, 8]
    table = [(r.team_id, r.home_matches, r.away_matches, r.total_matches, r.total_points,
              r.total_goals_scored, r.total_goals_conceded, r.goal_difference, r.league_position)
             for r in built["dim_teams"].collect()]
    assert table == EXPECTED_TABLE


def test_latest_row_wins_whole(mini):
    staged = {r.match_id: r for r in models.stg_matches(mini).collect()}
    assert staged[1].home_score == 2
    assert staged[7].status == "CANCELLED" and staged[7].home_score is None
    assert staged[2].status == "FINISHED"


def test_points_follow_winner_not_scores(spark):
    rows = [raw_row(NEW, 1, 1, 2, "FINISHED", 0, 1, "HOME_TEAM"),
            raw_row(NEW, 2, 1, 2, "FINISHED", 0, 2, "AWAY_TEAM")]
    res = {r.match_id: r for r in models.int_match_results(
        models.stg_matches(spark.createDataFrame(rows, RAW_MATCHES))).collect()}
    assert (res[1].home_points, res[1].away_points) == (3, 0)
    assert (res[2].home_points, res[2].away_points, res[2].home_goal_diff) == (0, 3, -2)


def test_ties_on_ingest_instant_are_deterministic(spark):
    a = raw_row(NEW, 1, 1, 2, "FINISHED", 1, 0, "HOME_TEAM")
    b = raw_row(NEW, 1, 1, 2, "FINISHED", 2, 0, "HOME_TEAM")
    for rows in ([a, b], [b, a]):
        df = spark.createDataFrame(rows, RAW_MATCHES).repartition(3)
        assert [r.home_score for r in models.stg_matches(df).collect()] == [2]


def test_ingest_time_compared_as_timestamp(spark):
    # '2026-06-10T06:00:00' sorts after '2026-06-10T06:00:00.5' as text but is earlier.
    rows = [raw_row("2026-06-10T06:00:00.500000", 1, 1, 2, "FINISHED", 1, 0, "HOME_TEAM"),
            raw_row("2026-06-10T06:00:00", 1, 1, 2, "CANCELLED")]
    staged = models.stg_matches(spark.createDataFrame(rows, RAW_MATCHES)).collect()
    assert staged[0].status == "FINISHED"


def test_points_sum_on_complete_results(spark, sf_small):
    from matchlake.sources.tables import read_loaded_matches
    res = models.int_match_results(models.stg_matches(read_loaded_matches(spark, sf_small)))
    agg = res.agg(F.sum(F.coalesce("home_points", F.lit(0)) + F.coalesce("away_points", F.lit(0)))
                  .alias("pts"),
                  F.sum(F.when(F.col("home_result").isin("WIN", "LOSS"), 3)
                        .when(F.col("home_result") == "DRAW", 2).otherwise(0)).alias("expected"),
                  F.sum("home_goal_diff").alias("gd")).first()
    assert agg.pts == agg.expected


def test_kickoff_text_must_be_an_instant(spark):
    texts = {"2025-08-31T23:30:00Z": "2025-08-31 23:30:00", "2025-08-31T23:30:00.5+02:00": "2025-08-31 21:30:00.5",
             "2025-08-31T23:30Z": None, "2025": None, "12:30": None, "2025-08-31": None, "TBD": None,
             "": None, None: None, "2025-02-31T12:00:00Z": None, "2025-08-31T23:30:00": None, " 2025-08-31T23:30:00Z": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", kickoff_ts("t").cast("string").alias("k"))
    assert {r.t: r.k for r in rows.collect()} == texts


def test_positions_without_one_window_over_all_teams(spark):
    totals = [(i, *t) for i, t in enumerate([(9, 2), (9, 2), (9, 1), (9, None), (4, 8), (4, 8), (0, 0), (None, 5),
                                             (None, None), (12, -3)])]
    made = spark.createDataFrame(totals, "team_id int, total_points long, goal_difference long")
    got = {r.team_id: r.league_position for r in league_rank(made).collect()}
    order = lambda t: tuple((v is None, -(v or 0)) for v in t[1:])
    assert got == {t[0]: 1 + sum(order(o) < order(t) for o in totals) for t in totals}
