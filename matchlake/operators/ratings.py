"""Elo ratings replayed over finished results.

A rating depends on every earlier result of the competition, so the replay is
sequential per competition: ``applyInPandas`` hands each competition's rated
results (one small row per finished match, taken from the current state, not
from the snapshots) to one Python task, which walks them in kick-off order.
Competitions replay in parallel.  The group size is the number of fixtures a
competition has played, which does not grow with how often the feed is
polled.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.schemas import AWAY_TEAM, DRAW, HOME_TEAM

# The Python functions of this module run inside executors; shipping them by
# value means executors need only pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = 1500.0
K = 20.0
SCALE = 400.0

RATED_SCHEMA = ("competition string, match_id bigint, kickoff timestamp, home_team_id bigint, "
                "away_team_id bigint, home_before double, away_before double, "
                "home_after double, away_after double")


def rated_results(res: DataFrame) -> DataFrame:
    """Results that can be rated: both team ids, a kick-off and a home/draw/away winner."""
    score = (F.when(F.col("winner") == HOME_TEAM, 1.0).when(F.col("winner") == DRAW, 0.5)
             .when(F.col("winner") == AWAY_TEAM, 0.0))
    return (res.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
                      & F.col("kickoff").isNotNull() & score.isNotNull())
            .select("competition", "match_id", "kickoff", "home_team_id", "away_team_id",
                    score.alias("s")))


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk one competition's results in (kick-off, match id) order, updating ratings."""
    pdf = pdf.sort_values(["kickoff", "match_id"], kind="mergesort")
    ratings: dict[int, float] = {}
    hb, ab, ha, aa = [], [], [], []
    for h_id, a_id, s in zip(pdf["home_team_id"], pdf["away_team_id"], pdf["s"]):
        h, a = ratings.get(h_id, START), ratings.get(a_id, START)
        expected = 1.0 / (1.0 + 10.0 ** ((a - h) / SCALE))
        delta = K * (s - expected)
        hb.append(h)
        ab.append(a)
        ratings[h_id] = h + delta
        ratings[a_id] = ratings.get(a_id, START) - delta
        ha.append(ratings[h_id])
        aa.append(ratings[a_id])
    return pd.DataFrame({
        "competition": pdf["competition"].values, "match_id": pdf["match_id"].values,
        "kickoff": pdf["kickoff"].values, "home_team_id": pdf["home_team_id"].values,
        "away_team_id": pdf["away_team_id"].values, "home_before": hb, "away_before": ab,
        "home_after": ha, "away_after": aa})


def elo_replay(res: DataFrame) -> DataFrame:
    """Per rated result: both teams' ratings before and after it."""
    return rated_results(res).groupBy("competition").applyInPandas(_replay, RATED_SCHEMA)


def team_ratings(replayed: DataFrame) -> DataFrame:
    """Each team's rating after its last rated result, and its number of rated results."""
    sides = replayed.select("competition", "kickoff", "match_id", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_after").alias("rating")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_after").alias("rating")))))
    return (sides.groupBy("competition", "team_id")
            .agg(F.max(F.struct("kickoff", "match_id", "rating")).getField("rating")
                 .alias("rating"),
                 F.count(F.lit(1)).alias("rated")))


def ratings_before(replayed: DataFrame) -> DataFrame:
    """Per result and side: (competition, match_id, team_id, rating before the match)."""
    return replayed.select("competition", "match_id", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_before").alias("rating")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_before").alias("rating")))))
