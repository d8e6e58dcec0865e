"""Profiles of the landed envelopes and of the loads: volume, hollow payloads,
replays, lateness and coverage gaps.

All of these work on envelope-level columns and array sizes, never exploding
the matches, so they read a few columns and shuffle only small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions import date_part, ingest_ts, match_count


def payload_match_count(envelopes: DataFrame) -> DataFrame:
    """One row per envelope (replays included) with its number of matches."""
    return envelopes.select("ingested_at", "execution_date", "competition",
                            match_count().alias("match_count"))


def ingest_date_parts(envelopes: DataFrame) -> DataFrame:
    """Distinct execution dates split into zero-padded year, month and day text."""
    dates = envelopes.select("execution_date").distinct()
    return dates.select("execution_date", date_part("execution_date", 1).alias("year"),
                        date_part("execution_date", 2).alias("month"),
                        date_part("execution_date", 3).alias("day"))


def envelope_profile(envelopes: DataFrame) -> DataFrame:
    """Per competition: envelopes, replays, hollow payloads, elements, time range, dates."""
    matches = F.col("data.matches")
    ts = ingest_ts("ingested_at")
    return (envelopes.groupBy("competition")
            .agg(F.count(F.lit(1)).alias("envelopes"),
                 F.count_distinct("ingested_at").alias("runs"),
                 F.count_if(F.col("data").isNull()).alias("null_data"),
                 F.count_if(F.col("data").isNotNull() & matches.isNull()).alias("null_matches"),
                 F.count_if(F.array_size(matches) == 0).alias("empty_matches"),
                 F.sum(match_count()).cast("bigint").alias("elements"),
                 F.min(ts).alias("first_ingested_at"),
                 F.max(ts).alias("last_ingested_at"),
                 F.count_distinct("execution_date").alias("dates"))
            .select("competition", "envelopes",
                    (F.col("envelopes") - F.col("runs")).alias("replays"), "null_data",
                    "null_matches", "empty_matches", "elements", "first_ingested_at",
                    "last_ingested_at", "dates"))


def ingest_lag(envelopes: DataFrame) -> DataFrame:
    """Runs per competition and lag in days between execution date and landing date."""
    runs = envelopes.select("competition", "ingested_at", "execution_date").distinct()
    lag = F.date_diff(F.to_date(ingest_ts("ingested_at")), F.to_date("execution_date"))
    return (runs.groupBy("competition", lag.cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("runs")))


def landings_per_date(envelopes: DataFrame) -> DataFrame:
    """Per competition and execution date: runs, replays, first/last landing, current size."""
    ts = ingest_ts("ingested_at")
    return (envelopes.groupBy("competition", "execution_date")
            .agg(F.count(F.lit(1)).alias("envelopes"),
                 F.count_distinct("ingested_at").alias("runs"),
                 F.min(F.struct(ts.alias("ts"), F.col("ingested_at"))).alias("first"),
                 F.max(F.struct(ts.alias("ts"), F.col("ingested_at"),
                                match_count().alias("n"))).alias("last"))
            .select("competition", "execution_date", "runs",
                    (F.col("envelopes") - F.col("runs")).alias("replays"),
                    F.col("first.ingested_at").alias("first_ingested_at"),
                    F.col("last.ingested_at").alias("last_ingested_at"),
                    F.col("last.n").alias("last_match_count")))


def backfill_dates(envelopes: DataFrame) -> DataFrame:
    """Dates inside each competition's range with no run, or only empty payloads."""
    per_date = (envelopes.groupBy("competition", "execution_date")
                .agg(F.max(match_count()).alias("most")))
    bounds = (per_date.groupBy("competition")
              .agg(F.min(F.to_date("execution_date")).alias("lo"),
                   F.max(F.to_date("execution_date")).alias("hi")))
    expected = (bounds.select("competition",
                              F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY")))
                              .alias("day"))
                .select("competition", F.date_format("day", "yyyy-MM-dd").alias("execution_date")))
    joined = expected.join(per_date, ["competition", "execution_date"], "left")
    return (joined.where(F.col("most").isNull() | (F.col("most") == 0))
            .select("competition", "execution_date",
                    F.when(F.col("most").isNull(), "no_run").otherwise("empty_payload")
                    .alias("reason")))


# --- SQL statements over a table named match_payloads ---------------------------------

PAYLOAD_MATCH_COUNT_SQL = """
SELECT ingested_at, execution_date, competition,
       CAST(coalesce(len(data.matches), 0) AS INTEGER) AS match_count
FROM match_payloads"""

INGEST_DATE_PARTS_SQL = """
SELECT execution_date, split_part(execution_date, '-', 1) AS year,
       split_part(execution_date, '-', 2) AS month, split_part(execution_date, '-', 3) AS day
FROM (SELECT DISTINCT execution_date FROM match_payloads)"""

ENVELOPE_PROFILE_SQL = """
SELECT competition, count(*) AS envelopes, count(*) - count(DISTINCT ingested_at) AS replays,
       count(*) FILTER (data IS NULL) AS null_data,
       count(*) FILTER (data IS NOT NULL AND data.matches IS NULL) AS null_matches,
       count(*) FILTER (len(data.matches) = 0) AS empty_matches,
       CAST(coalesce(sum(len(data.matches)), 0) AS BIGINT) AS elements,
       min(CAST(ingested_at AS TIMESTAMP)) AS first_ingested_at,
       max(CAST(ingested_at AS TIMESTAMP)) AS last_ingested_at,
       count(DISTINCT execution_date) AS dates
FROM match_payloads GROUP BY competition"""

INGEST_LAG_SQL = """
SELECT competition,
       CAST(CAST(CAST(ingested_at AS TIMESTAMP) AS DATE) - CAST(execution_date AS DATE) AS INTEGER) AS lag_days,
       count(*) AS runs
FROM (SELECT DISTINCT competition, ingested_at, execution_date FROM match_payloads)
GROUP BY ALL"""

LANDINGS_PER_DATE_SQL = """
SELECT competition, execution_date, count(DISTINCT ingested_at) AS runs,
       count(*) - count(DISTINCT ingested_at) AS replays,
       arg_min(ingested_at, CAST(ingested_at AS TIMESTAMP)) AS first_ingested_at,
       arg_max(ingested_at, CAST(ingested_at AS TIMESTAMP)) AS last_ingested_at,
       CAST(arg_max(coalesce(len(data.matches), 0), CAST(ingested_at AS TIMESTAMP)) AS INTEGER) AS last_match_count
FROM match_payloads GROUP BY ALL"""

BACKFILL_DATES_SQL = """
WITH per_date AS (
    SELECT competition, execution_date, max(coalesce(len(data.matches), 0)) AS most
    FROM match_payloads GROUP BY ALL
),
bounds AS (
    SELECT competition, min(CAST(execution_date AS DATE)) AS lo, max(CAST(execution_date AS DATE)) AS hi
    FROM per_date GROUP BY competition
),
expected AS (
    SELECT competition, strftime(unnest(generate_series(lo, hi, INTERVAL 1 DAY)), '%Y-%m-%d') AS execution_date
    FROM bounds
)
SELECT e.competition, e.execution_date,
       CASE WHEN p.most IS NULL THEN 'no_run' ELSE 'empty_payload' END AS reason
FROM expected e LEFT JOIN per_date p USING (competition, execution_date)
WHERE p.most IS NULL OR p.most = 0"""
