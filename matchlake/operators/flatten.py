"""Explode envelopes into match rows and derive the processed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import home_result, kickoff_ts, total_goals

# Flat column name -> path inside one exploded element ``m``.
FLAT_FIELDS = [
    ("match_id", "id"),
    ("match_date", "utcDate"),
    ("status", "status"),
    ("matchday", "matchday"),
    ("stage", "stage"),
    ("home_team_id", "homeTeam.id"),
    ("home_team_name", "homeTeam.name"),
    ("home_team_short", "homeTeam.shortName"),
    ("away_team_id", "awayTeam.id"),
    ("away_team_name", "awayTeam.name"),
    ("away_team_short", "awayTeam.shortName"),
    ("home_score", "score.fullTime.home"),
    ("away_score", "score.fullTime.away"),
    ("home_score_ht", "score.halfTime.home"),
    ("away_score_ht", "score.halfTime.away"),
    ("winner", "score.winner"),
]


def explode_matches(envelopes: DataFrame, *carry: str, alias: str = "m") -> DataFrame:
    """One row per element of ``data.matches`` with the envelope columns in ``carry``.

    A NULL ``data``, NULL ``matches`` or an empty array emits no rows (``explode``,
    not ``explode_outer``); elements repeated inside one array are all kept.
    """
    return envelopes.select(*carry, F.explode("data.matches").alias(alias))


def element_fields(alias: str = "m") -> list[Column]:
    """The 16 element fields as flat, renamed columns."""
    return [F.col(f"{alias}.{path}").alias(name) for name, path in FLAT_FIELDS]


def explode_fields(envelopes: DataFrame, carry: list[str], names: list[str]) -> DataFrame:
    """One row per element with only the named flat fields (and ``carry`` columns).

    Each field is taken as a whole array (``data.matches.score.fullTime.home``)
    and the arrays are zipped before exploding, so the Parquet scan reads only
    those nested leaves instead of every field of every element.  Rows and
    NULLs are exactly those of exploding the elements.
    """
    paths = dict(FLAT_FIELDS)
    arrays = [F.col(f"data.matches.{paths[n]}").alias(n) for n in names]
    return (envelopes.select(*carry, F.explode(F.arrays_zip(*arrays)).alias("z"))
            .select(*carry, *[F.col(f"z.{n}").alias(n) for n in names]))


def flatten_matches(envelopes: DataFrame) -> DataFrame:
    """The 18 flat columns: envelope ingest columns plus 16 element fields."""
    return (explode_matches(envelopes, "ingested_at", "execution_date")
            .select("ingested_at", "execution_date", *element_fields()))


def derived_columns(match_date: str = "match_date") -> list[Column]:
    """match_timestamp, total_goals, home_result, year and month of a flat row."""
    ts = kickoff_ts(match_date)
    return [
        ts.alias("match_timestamp"),
        total_goals().alias("total_goals"),
        home_result().alias("home_result"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
    ]


def add_derived_columns(flat: DataFrame) -> DataFrame:
    """Append the derived columns in one projection (the processed 23 columns)."""
    return flat.select("*", *derived_columns())


def processed_matches(envelopes: DataFrame) -> DataFrame:
    """Flatten and derive: the 23 processed columns, partition keys last."""
    return add_derived_columns(flatten_matches(envelopes))


def select_matches(envelopes: DataFrame, competition: str = "PL",
                   date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Keep one competition's envelopes and, within each, matches between two dates.

    Bounds are inclusive ``YYYY-MM-DD`` values on the UTC kick-off date; an
    absent bound does not restrict.  When any bound is given, matches whose
    kick-off does not parse are dropped.  The array is filtered in place so the
    envelope shape is kept.
    """
    selected = envelopes.where(F.col("competition") == F.lit(competition))
    if date_from is None and date_to is None:
        return selected

    def keep(m: Column) -> Column:
        day = F.to_date(kickoff_ts(m.getField("utcDate")))
        cond = day.isNotNull()
        if date_from is not None:
            cond = cond & (day >= F.to_date(F.lit(date_from)))
        if date_to is not None:
            cond = cond & (day <= F.to_date(F.lit(date_to)))
        return cond

    return selected.withColumn(
        "data", F.col("data").withField("matches", F.filter("data.matches", keep)))


# --- SQL statements over a table named match_payloads ---------------------------------

ELEMENTS_SQL_CTE = """
WITH elements AS (
    SELECT competition, ingested_at, execution_date, unnest(data.matches) AS m
    FROM match_payloads
),
flat AS (
    SELECT ingested_at, execution_date, m.id AS match_id, m.utcDate AS match_date,
           m.status AS status, m.matchday AS matchday, m.stage AS stage,
           m.homeTeam.id AS home_team_id, m.homeTeam.name AS home_team_name,
           m.homeTeam.shortName AS home_team_short, m.awayTeam.id AS away_team_id,
           m.awayTeam.name AS away_team_name, m.awayTeam.shortName AS away_team_short,
           m.score.fullTime.home AS home_score, m.score.fullTime.away AS away_score,
           m.score.halfTime.home AS home_score_ht, m.score.halfTime.away AS away_score_ht,
           m.score.winner AS winner,
           try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') AS match_timestamp,
           competition
    FROM elements
)
"""

FLATTEN_MATCHES_SQL = ELEMENTS_SQL_CTE + """
SELECT ingested_at, execution_date, match_id, match_date, status, matchday, stage,
       home_team_id, home_team_name, home_team_short, away_team_id, away_team_name,
       away_team_short, home_score, away_score, home_score_ht, away_score_ht, winner
FROM flat"""

MATCH_TIMESTAMP_SQL = ELEMENTS_SQL_CTE + "SELECT match_id, match_date, match_timestamp FROM flat"

TOTAL_GOALS_SQL = ELEMENTS_SQL_CTE + """
SELECT match_id, home_score, away_score, home_score + away_score AS total_goals FROM flat"""

HOME_RESULT_SQL = ELEMENTS_SQL_CTE + """
SELECT match_id, winner,
       CASE winner WHEN 'HOME_TEAM' THEN 'WIN' WHEN 'AWAY_TEAM' THEN 'LOSS'
                   WHEN 'DRAW' THEN 'DRAW' ELSE 'UNKNOWN' END AS home_result
FROM flat"""

MATCH_YEAR_MONTH_SQL = ELEMENTS_SQL_CTE + """
SELECT match_id, match_timestamp, CAST(year(match_timestamp) AS INTEGER) AS year,
       CAST(month(match_timestamp) AS INTEGER) AS month
FROM flat"""

SELECT_MATCHES_SQL = ELEMENTS_SQL_CTE + """
SELECT competition, ingested_at, execution_date, match_id, match_date AS utc_date
FROM flat
WHERE competition = 'PL' AND CAST(match_timestamp AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'"""
