"""Declared schemas, column lists and enumerations.

Inputs are read with these schemas instead of inferring them: inference turns
an empty ``matches`` array into ``array<string>`` and all-NULL scores into
strings, which would fail the jobs before the quality gate can reject a batch.
Fields outside the declared schema are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEAM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("shortName", T.StringType()),
])

SCORE_PAIR = T.StructType([
    T.StructField("home", T.LongType()),
    T.StructField("away", T.LongType()),
])

SCORE = T.StructType([
    T.StructField("winner", T.StringType()),
    T.StructField("fullTime", SCORE_PAIR),
    T.StructField("halfTime", SCORE_PAIR),
])

# One element of data.matches, in the provider's field order.  Ties between
# versions of a match seen at the same instant are broken on this order.
MATCH = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("utcDate", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("matchday", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("homeTeam", TEAM),
    T.StructField("awayTeam", TEAM),
    T.StructField("score", SCORE),
])

PAYLOAD = T.StructType([T.StructField("matches", T.ArrayType(MATCH))])

# A landed envelope: fetch metadata plus the response body under ``data``.
ENVELOPE = T.StructType([
    T.StructField("ingested_at", T.StringType()),
    T.StructField("execution_date", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("competition", T.StringType()),
    T.StructField("data", PAYLOAD),
])

# The 18 flat columns produced from an exploded element.
FLAT_COLUMNS = [
    "ingested_at", "execution_date", "match_id", "match_date", "status", "matchday",
    "stage", "home_team_id", "home_team_name", "home_team_short", "away_team_id",
    "away_team_name", "away_team_short", "home_score", "away_score", "home_score_ht",
    "away_score_ht", "winner",
]

# Derived columns added by the cleaning job; year and month are partition keys.
DERIVED_COLUMNS = ["match_timestamp", "total_goals", "home_result", "year", "month"]

PROCESSED_COLUMNS = FLAT_COLUMNS + DERIVED_COLUMNS

# The raw warehouse table: processed rows without the partition columns.
RAW_COLUMNS = FLAT_COLUMNS + ["match_timestamp", "total_goals", "home_result"]

RAW_MATCHES = T.StructType([
    T.StructField("ingested_at", T.StringType()),
    T.StructField("execution_date", T.StringType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("match_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("matchday", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("home_team_name", T.StringType()),
    T.StructField("home_team_short", T.StringType()),
    T.StructField("away_team_id", T.LongType()),
    T.StructField("away_team_name", T.StringType()),
    T.StructField("away_team_short", T.StringType()),
    T.StructField("home_score", T.LongType()),
    T.StructField("away_score", T.LongType()),
    T.StructField("home_score_ht", T.LongType()),
    T.StructField("away_score_ht", T.LongType()),
    T.StructField("winner", T.StringType()),
    T.StructField("match_timestamp", T.TimestampType()),
    T.StructField("total_goals", T.LongType()),
    T.StructField("home_result", T.StringType()),
])

# The staging model's 20 columns, in order.
STAGED_COLUMNS = [
    "match_id", "home_team_id", "away_team_id", "match_timestamp", "matchday", "status",
    "stage", "home_team_name", "home_team_short", "away_team_name", "away_team_short",
    "home_score", "away_score", "home_score_ht", "away_score_ht", "total_goals", "winner",
    "home_result", "ingested_at", "execution_date",
]

RESULT_COLUMNS = STAGED_COLUMNS + ["home_points", "away_points", "home_goal_diff"]

# The match fact table's 18 columns, in order.
FACT_COLUMNS = [
    "match_id", "match_timestamp", "matchday", "status", "home_team_id", "home_team_name",
    "away_team_id", "away_team_name", "home_score", "away_score", "home_score_ht",
    "away_score_ht", "total_goals", "home_goal_diff", "winner", "home_result",
    "home_points", "away_points",
]

LEAGUE_COLUMNS = [
    "team_id", "team_name", "home_matches", "away_matches", "total_matches", "total_points",
    "total_goals_scored", "total_goals_conceded", "goal_difference", "league_position",
]

# Status values the staging model accepts (anything else is reported).
ACCEPTED_STATUSES = [
    "FINISHED", "SCHEDULED", "TIMED", "POSTPONED", "CANCELLED", "IN_PLAY", "PAUSED",
    "SUSPENDED",
]

# Provider winner codes.
HOME_TEAM, AWAY_TEAM, DRAW = "HOME_TEAM", "AWAY_TEAM", "DRAW"
FINISHED = "FINISHED"
