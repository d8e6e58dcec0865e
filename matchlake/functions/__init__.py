"""Column expressions shared by the jobs; all are built-in Spark functions."""

from matchlake.functions.columns import (
    away_points,
    date_part,
    home_goal_diff,
    home_points,
    home_result,
    ingest_ts,
    kickoff_ts,
    match_count,
    side_letter,
    total_goals,
)

__all__ = [
    "away_points", "date_part", "home_goal_diff", "home_points", "home_result", "ingest_ts",
    "kickoff_ts", "match_count", "side_letter", "total_goals",
]
