"""The four warehouse models, built from the raw table of loaded match rows.

``stg_matches``       latest row per match, NULL keys dropped, columns cast
``int_match_results`` finished staged matches with points and goal difference
``fct_matches``       the 18-column fact projection of the results
``dim_teams``         the ranked league table, competitions pooled

Staging deduplicates *before* results filter on status, so a match reported
finished and later cancelled leaves the marts.  The ``*_SQL`` constants state
the same models in plain SQL over a table named ``loaded_matches``; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions import away_points, home_goal_diff, home_points, ingest_ts
from matchlake.operators.latest import latest_by_ingest
from matchlake.operators.league import both_sides_stats, join_home_away, league_rank, team_totals
from matchlake.schemas import FACT_COLUMNS, FINISHED, LEAGUE_COLUMNS, STAGED_COLUMNS


def staging_cast(raw: DataFrame) -> DataFrame:
    """Project the 20 staged columns; ingest text becomes a timestamp, kick-off text is dropped.

    The ingest cast is strict: unparseable text fails the query.
    """
    return raw.select(*[ingest_ts("ingested_at").alias("ingested_at") if c == "ingested_at"
                        else F.col(c) for c in STAGED_COLUMNS])


def drop_null_keys(rows: DataFrame, key: str = "match_id") -> DataFrame:
    """Rows whose ``key`` is not NULL; every other defect is kept."""
    return rows.where(F.col(key).isNotNull())


def stg_matches(raw: DataFrame) -> DataFrame:
    """Staging: the latest row of every match by ingest instant, cast and renamed."""
    return staging_cast(latest_by_ingest(raw, "match_id"))


def finished_matches(staged: DataFrame) -> DataFrame:
    """Staged matches whose status is exactly ``FINISHED`` (case-sensitive)."""
    return staged.where(F.col("status") == FINISHED)


def int_match_results(staged: DataFrame) -> DataFrame:
    """Results: finished staged matches, points from home_result, home goal difference."""
    return finished_matches(staged).select(
        *STAGED_COLUMNS, home_points().alias("home_points"),
        away_points().alias("away_points"), home_goal_diff().alias("home_goal_diff"))


def fct_matches(results: DataFrame) -> DataFrame:
    """The match fact table: one row per finished match, 18 columns."""
    return results.select(*FACT_COLUMNS)


def dim_teams(results: DataFrame) -> DataFrame:
    """The ranked league table, one row per team id and home name, ordered by position."""
    home, away = both_sides_stats(results)
    return (league_rank(team_totals(join_home_away(home, away)))
            .select(*LEAGUE_COLUMNS)
            .orderBy("league_position", "team_id"))


def build_models(raw: DataFrame) -> dict[str, DataFrame]:
    """All four models from one raw table (lazy; publish them with ``sources.catalog``)."""
    staged = stg_matches(raw)
    results = int_match_results(staged)
    return {
        "stg_matches": staged,
        "int_match_results": results,
        "fct_matches": fct_matches(results),
        "dim_teams": dim_teams(results),
    }


# --- The same models in SQL over a table named loaded_matches -------------------------

STAGED_SQL_CTE = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY match_id
        ORDER BY CAST(ingested_at AS TIMESTAMP) DESC,
                 ingested_at DESC NULLS LAST, execution_date DESC NULLS LAST,
                 match_date DESC NULLS LAST, status DESC NULLS LAST, matchday DESC NULLS LAST,
                 stage DESC NULLS LAST, home_team_id DESC NULLS LAST,
                 home_team_name DESC NULLS LAST, home_team_short DESC NULLS LAST,
                 away_team_id DESC NULLS LAST, away_team_name DESC NULLS LAST,
                 away_team_short DESC NULLS LAST, home_score DESC NULLS LAST,
                 away_score DESC NULLS LAST, home_score_ht DESC NULLS LAST,
                 away_score_ht DESC NULLS LAST, winner DESC NULLS LAST,
                 match_timestamp DESC NULLS LAST, total_goals DESC NULLS LAST,
                 home_result DESC NULLS LAST) AS rn
    FROM loaded_matches
    WHERE match_id IS NOT NULL
),
staged AS (
    SELECT match_id, home_team_id, away_team_id, timezone('UTC', match_timestamp) AS match_timestamp,
           matchday, status, stage, home_team_name, home_team_short, away_team_name,
           away_team_short, home_score, away_score, home_score_ht, away_score_ht, total_goals,
           winner, home_result, CAST(ingested_at AS TIMESTAMP) AS ingested_at, execution_date
    FROM ranked WHERE rn = 1
),
results AS (
    SELECT *,
           CAST(CASE home_result WHEN 'WIN' THEN 3 WHEN 'DRAW' THEN 1 WHEN 'LOSS' THEN 0 END AS BIGINT) AS home_points,
           CAST(CASE home_result WHEN 'LOSS' THEN 3 WHEN 'DRAW' THEN 1 WHEN 'WIN' THEN 0 END AS BIGINT) AS away_points,
           home_score - away_score AS home_goal_diff
    FROM staged WHERE status = 'FINISHED'
),
home_side AS (
    SELECT home_team_id AS team_id, home_team_name AS team_name, count(*) AS home_matches,
           CAST(sum(home_points) AS BIGINT) AS home_points,
           CAST(sum(home_score) AS BIGINT) AS home_goals_scored,
           CAST(sum(away_score) AS BIGINT) AS home_goals_conceded
    FROM results GROUP BY 1, 2
),
away_side AS (
    SELECT away_team_id AS team_id, away_team_name AS team_name, count(*) AS away_matches,
           CAST(sum(away_points) AS BIGINT) AS away_points,
           CAST(sum(away_score) AS BIGINT) AS away_goals_scored,
           CAST(sum(home_score) AS BIGINT) AS away_goals_conceded
    FROM results GROUP BY 1, 2
),
paired AS (
    SELECT h.team_id, h.team_name, h.home_matches, h.home_points, h.home_goals_scored,
           h.home_goals_conceded, a.away_matches, a.away_points, a.away_goals_scored,
           a.away_goals_conceded
    FROM home_side h JOIN away_side a ON h.team_id = a.team_id
),
totals AS (
    SELECT team_id, team_name, home_matches, away_matches,
           home_matches + away_matches AS total_matches,
           home_points + away_points AS total_points,
           home_goals_scored + away_goals_scored AS total_goals_scored,
           home_goals_conceded + away_goals_conceded AS total_goals_conceded,
           (home_goals_scored + away_goals_scored) - (home_goals_conceded + away_goals_conceded) AS goal_difference
    FROM paired
),
ranked_teams AS (
    SELECT *, CAST(rank() OVER (ORDER BY total_points DESC NULLS LAST,
                                      goal_difference DESC NULLS LAST) AS BIGINT) AS league_position
    FROM totals
)
"""

STG_MATCHES_SQL = STAGED_SQL_CTE + "SELECT * FROM staged"
FINISHED_MATCHES_SQL = STAGED_SQL_CTE + "SELECT * FROM staged WHERE status = 'FINISHED'"
INT_MATCH_RESULTS_SQL = STAGED_SQL_CTE + "SELECT * FROM results"
FCT_MATCHES_SQL = STAGED_SQL_CTE + """
SELECT match_id, match_timestamp, matchday, status, home_team_id, home_team_name,
       away_team_id, away_team_name, home_score, away_score, home_score_ht, away_score_ht,
       total_goals, home_goal_diff, winner, home_result, home_points, away_points
FROM results"""
HOME_STATS_SQL = STAGED_SQL_CTE + "SELECT * FROM home_side"
AWAY_STATS_SQL = STAGED_SQL_CTE + "SELECT * FROM away_side"
JOIN_HOME_AWAY_SQL = STAGED_SQL_CTE + "SELECT * FROM paired"
TEAM_TOTALS_SQL = STAGED_SQL_CTE + "SELECT * FROM totals"
LEAGUE_RANK_SQL = STAGED_SQL_CTE + """
SELECT team_id, team_name, total_points, goal_difference, league_position FROM ranked_teams"""
DIM_TEAMS_SQL = STAGED_SQL_CTE + """
SELECT team_id, team_name, home_matches, away_matches, total_matches, total_points,
       total_goals_scored, total_goals_conceded, goal_difference, league_position
FROM ranked_teams ORDER BY league_position, team_id"""

# The ten declared column checks of the models, as SQL: failures per check and verdict.
QUALITY_REPORT_SQL = STAGED_SQL_CTE + """,
checks AS (
    SELECT 'stg_matches' AS model, 'match_id' AS "column", 'unique' AS "check",
           (SELECT count(*) FROM (SELECT match_id FROM staged WHERE match_id IS NOT NULL
                                  GROUP BY match_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'stg_matches', 'match_id', 'not_null',
           (SELECT count(*) FROM staged WHERE match_id IS NULL)
    UNION ALL SELECT 'stg_matches', 'home_team_id', 'not_null',
           (SELECT count(*) FROM staged WHERE home_team_id IS NULL)
    UNION ALL SELECT 'stg_matches', 'away_team_id', 'not_null',
           (SELECT count(*) FROM staged WHERE away_team_id IS NULL)
    UNION ALL SELECT 'stg_matches', 'status', 'accepted_values',
           (SELECT count(DISTINCT status) FROM staged WHERE status NOT IN ('FINISHED', 'SCHEDULED',
                'TIMED', 'POSTPONED', 'CANCELLED', 'IN_PLAY', 'PAUSED', 'SUSPENDED'))
    UNION ALL SELECT 'dim_teams', 'team_id', 'unique',
           (SELECT count(*) FROM (SELECT team_id FROM ranked_teams WHERE team_id IS NOT NULL
                                  GROUP BY team_id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_teams', 'team_id', 'not_null',
           (SELECT count(*) FROM ranked_teams WHERE team_id IS NULL)
    UNION ALL SELECT 'dim_teams', 'total_points', 'not_null',
           (SELECT count(*) FROM ranked_teams WHERE total_points IS NULL)
    UNION ALL SELECT 'fct_matches', 'match_id', 'unique',
           (SELECT count(*) FROM (SELECT match_id FROM results WHERE match_id IS NOT NULL
                                  GROUP BY match_id HAVING count(*) > 1))
    UNION ALL SELECT 'fct_matches', 'match_id', 'not_null',
           (SELECT count(*) FROM results WHERE match_id IS NULL)
)
SELECT model, "column", "check", failures, failures = 0 AS passed FROM checks"""

_RAW_COLUMNS_SQL = """ingested_at, execution_date, match_id, match_date, status, matchday, stage,
       home_team_id, home_team_name, home_team_short, away_team_id, away_team_name,
       away_team_short, home_score, away_score, home_score_ht, away_score_ht, winner,
       timezone('UTC', match_timestamp) AS match_timestamp, total_goals, home_result"""

# The raw table as stored (timestamps as UTC wall time).
RAW_TABLE_SQL = f"SELECT {_RAW_COLUMNS_SQL} FROM loaded_matches"

# Every raw row projected to the staged columns.
STAGING_CAST_SQL = """
SELECT match_id, home_team_id, away_team_id, timezone('UTC', match_timestamp) AS match_timestamp,
       matchday, status, stage, home_team_name, home_team_short, away_team_name, away_team_short,
       home_score, away_score, home_score_ht, away_score_ht, total_goals, winner, home_result,
       CAST(ingested_at AS TIMESTAMP) AS ingested_at, execution_date
FROM loaded_matches"""

# The latest raw row of every match, all 21 columns.
LATEST_PER_KEY_SQL = STAGED_SQL_CTE + f"SELECT {_RAW_COLUMNS_SQL} FROM ranked WHERE rn = 1"

# Points of every raw row from its home result.
MATCH_POINTS_SQL = """
SELECT match_id, ingested_at, home_result,
       CAST(CASE home_result WHEN 'WIN' THEN 3 WHEN 'DRAW' THEN 1 WHEN 'LOSS' THEN 0 END AS BIGINT) AS home_points,
       CAST(CASE home_result WHEN 'LOSS' THEN 3 WHEN 'DRAW' THEN 1 WHEN 'WIN' THEN 0 END AS BIGINT) AS away_points
FROM loaded_matches"""

# Home minus away score of every raw row.
HOME_GOAL_DIFF_SQL = """
SELECT match_id, ingested_at, home_score, away_score, home_score - away_score AS home_goal_diff
FROM loaded_matches"""

# Team ids occurring more than once in the league table.
CHECK_UNIQUE_SQL = STAGED_SQL_CTE + """
SELECT team_id AS value, count(*) AS n FROM ranked_teams
WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1"""

# Staged status values outside the accepted list.
CHECK_ACCEPTED_VALUES_SQL = STAGED_SQL_CTE + """
SELECT status AS value, count(*) AS n FROM staged
WHERE status IS NOT NULL AND status NOT IN ('FINISHED', 'SCHEDULED', 'TIMED', 'POSTPONED',
                                            'CANCELLED', 'IN_PLAY', 'PAUSED', 'SUSPENDED')
GROUP BY status"""

# Per load date: rows, loads, distinct rows, exact duplicates, matches, superseded rows.
RERUN_DUPLICATES_SQL = """
WITH per_date AS (
    SELECT execution_date, count(*) AS rows, count(DISTINCT ingested_at) AS loads,
           count(DISTINCT match_id) AS matches
    FROM loaded_matches GROUP BY execution_date
),
distinct_rows AS (
    SELECT execution_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM loaded_matches) GROUP BY execution_date
),
latest AS (
    SELECT execution_date, match_id, max(CAST(ingested_at AS TIMESTAMP)) AS latest
    FROM loaded_matches GROUP BY execution_date, match_id
),
superseded AS (
    SELECT l.execution_date, count(*) AS superseded
    FROM loaded_matches l JOIN latest t
      ON l.execution_date = t.execution_date AND l.match_id = t.match_id
    WHERE CAST(l.ingested_at AS TIMESTAMP) < t.latest GROUP BY l.execution_date
)
SELECT p.execution_date, p.rows, p.loads, d.distinct_rows, p.rows - d.distinct_rows AS exact_duplicates,
       p.matches, coalesce(s.superseded, 0) AS superseded
FROM per_date p JOIN distinct_rows d USING (execution_date)
LEFT JOIN superseded s USING (execution_date)"""
