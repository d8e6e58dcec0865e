"""League-table building blocks.

Home and away sides are aggregated separately and paired on team id, so a
team needs a finished home match and a finished away match to appear, and a
team reported under several names fans out (m home names x n away names).
Points come from the result code, never from the scores.

The side aggregates are team-sized, so the pairing join is small; adaptive
execution broadcasts it only when the measured size is under the broadcast
threshold and otherwise keeps the sort-merge join.  Ranking windows are always
partitioned: by competition or snapshot, or by points where all teams share one
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.schemas import AWAY_TEAM, DRAW, HOME_TEAM


def side_stats(results: DataFrame, side: str, by: Sequence[str] = ()) -> DataFrame:
    """Per (``by``..., team id, team name) of one side: matches, points, goals for and against.

    ``side`` is ``'home'`` or ``'away'``.  Sums skip NULLs and are NULL when every
    input is NULL; a NULL team id is its own group.
    """
    other = "away" if side == "home" else "home"
    return (results.groupBy(*by, F.col(f"{side}_team_id").alias("team_id"),
                            F.col(f"{side}_team_name").alias("team_name"))
            .agg(F.count(F.lit(1)).alias(f"{side}_matches"),
                 F.sum(f"{side}_points").alias(f"{side}_points"),
                 F.sum(f"{side}_score").alias(f"{side}_goals_scored"),
                 F.sum(f"{other}_score").alias(f"{side}_goals_conceded")))


def home_stats(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return side_stats(results, "home", by)


def away_stats(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return side_stats(results, "away", by)


def join_home_away(home: DataFrame, away: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pair every home group with every away group of the same team id (inner join).

    The name comes from the home side; NULL ids never pair.
    """
    keys = [*by, "team_id"]
    return (home.join(away.drop("team_name"), on=keys, how="inner")
            .select(*keys, "team_name", "home_matches", "home_points", "home_goals_scored",
                    "home_goals_conceded", "away_matches", "away_points",
                    "away_goals_scored", "away_goals_conceded"))


def team_totals(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the two sides; any NULL operand makes the total NULL."""
    scored = F.col("home_goals_scored") + F.col("away_goals_scored")
    conceded = F.col("home_goals_conceded") + F.col("away_goals_conceded")
    return joined.select(
        *by, "team_id", "team_name", "home_matches", "away_matches",
        (F.col("home_matches") + F.col("away_matches")).alias("total_matches"),
        (F.col("home_points") + F.col("away_points")).alias("total_points"),
        scored.alias("total_goals_scored"),
        conceded.alias("total_goals_conceded"),
        (scored - conceded).alias("goal_difference"))


def rank_by(points: str, difference: str, by: Sequence[str]) -> Column:
    """Competition ranking (1, 1, 3) per ``by``: points then goal difference, descending, NULLs last."""
    window = Window.partitionBy(*by).orderBy(F.col(points).desc_nulls_last(), F.col(difference).desc_nulls_last())
    return F.rank().over(window).cast("bigint")


def league_rank(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Append league_position; goals scored and head-to-head never break ties.

    Without ``by`` all rows form one table.  They are then ranked within each
    number of points, and the teams with more points are counted from a table of
    one row per number of points, which a season's length bounds.  So no task
    ranks all teams.
    """
    if by:
        return totals.withColumn("league_position", rank_by("total_points", "goal_difference", by))
    above = Window.orderBy(F.col("total_points").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    levels = (totals.groupBy("total_points").agg(F.count(F.lit(1)).alias("teams"))
              .select(F.col("total_points").alias("level"), F.coalesce(F.sum("teams").over(above), F.lit(0)).alias("above")))
    within = Window.partitionBy("total_points").orderBy(F.col("goal_difference").desc_nulls_last())
    return (totals.withColumn("within", F.rank().over(within))
            .join(levels, F.col("total_points").eqNullSafe(F.col("level")))
            .select(*totals.columns, (F.col("above") + F.col("within")).cast("bigint").alias("league_position")))


def both_sides_stats(results: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Home and away aggregates from one pass over ``results``.

    Each result is turned into a home row and an away row (``inline``, no
    union, so the results are read and shuffled once) and aggregated per
    (side, team id, team name); the two sides are then split apart.  Same
    values as ``home_stats`` and ``away_stats``.
    """
    def side(name: str, other: str) -> Column:
        return F.struct(F.lit(name).alias("side"), F.col(f"{name}_team_id").alias("team_id"),
                        F.col(f"{name}_team_name").alias("team_name"),
                        F.col(f"{name}_points").alias("points"),
                        F.col(f"{name}_score").alias("scored"),
                        F.col(f"{other}_score").alias("conceded"))

    rows = results.select(*by, F.inline(F.array(side("home", "away"), side("away", "home"))))
    agg = (rows.groupBy(*by, "side", "team_id", "team_name")
           .agg(F.count(F.lit(1)).alias("matches"), F.sum("points").alias("points"),
                F.sum("scored").alias("goals_scored"), F.sum("conceded").alias("goals_conceded")))

    def pick(name: str) -> DataFrame:
        return agg.where(F.col("side") == name).select(
            *by, "team_id", "team_name", F.col("matches").alias(f"{name}_matches"),
            F.col("points").alias(f"{name}_points"),
            F.col("goals_scored").alias(f"{name}_goals_scored"),
            F.col("goals_conceded").alias(f"{name}_goals_conceded"))

    return pick("home"), pick("away")


def league_table(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Results (with home/away points and scores) -> ranked league rows per ``by``."""
    home, away = both_sides_stats(results, by)
    return league_rank(team_totals(join_home_away(home, away, by), by), by)


def winner_points(winner: Column) -> tuple[Column, Column]:
    """Home and away points straight from the winner code; NULL for other codes."""
    home = (F.when(winner == HOME_TEAM, 3).when(winner == DRAW, 1)
            .when(winner == AWAY_TEAM, 0).cast("bigint"))
    away = (F.when(winner == AWAY_TEAM, 3).when(winner == DRAW, 1)
            .when(winner == HOME_TEAM, 0).cast("bigint"))
    return home, away


def team_sides(results: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per result and side (team id, points, goals for/against).

    Points come from winner: 3 to the winning side, 1 each for a draw, nothing
    for another or NULL winner (the match still counts as played).  NULL goals
    add 0.  Two rows per result, generated by one ``inline`` (no union, no
    second scan).
    """
    w = F.col("winner")
    home_pts = F.when(w == HOME_TEAM, 3).when(w == DRAW, 1).otherwise(0)
    away_pts = F.when(w == AWAY_TEAM, 3).when(w == DRAW, 1).otherwise(0)
    hs = F.coalesce(F.col("home_score"), F.lit(0))
    as_ = F.coalesce(F.col("away_score"), F.lit(0))
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), home_pts.alias("points"),
                 hs.alias("goals_for"), as_.alias("goals_against")),
        F.struct(F.col("away_team_id").alias("team_id"), away_pts.alias("points"),
                 as_.alias("goals_for"), hs.alias("goals_against")))
    return results.select(*by, F.inline(sides))
