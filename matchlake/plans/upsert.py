"""Current state of every match, maintained by merging batches into a stored table.

Merge rule: an incoming version of a match replaces the stored one only when
its ingest instant is greater (ties: greater in element field order), so a
late catch-up batch never overwrites newer data.  That rule keeps the maximum
of a total order, which is associative, commutative and idempotent: merging
dates one by one in date order, several at once, or a batch twice all give
the same table, equal to the latest state over everything merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions import kickoff_ts
from matchlake.operators.latest import FEED_SQL_CTE, latest_match_state
from matchlake.schemas import MATCH
from matchlake.sources.state import VersionedTable

# Stored columns: the key, the ingest instant and text, and the whole element
# (kept so later merges can break ties on it).
STATE = T.StructType([
    T.StructField("competition", T.StringType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingested_at", T.StringType()),
    T.StructField("m", MATCH),
])


def batch_state(envelopes: DataFrame) -> DataFrame:
    """The latest version of every match within a batch of envelopes, in stored form."""
    return (latest_match_state(envelopes)
            .select("competition", F.col("id").alias("match_id"), "ts", "ingested_at", "m"))


def merge_state(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Keep, per (competition, match_id), the newer of the stored and incoming versions."""
    both = incoming if stored is None else stored.unionByName(incoming)
    return (both.groupBy("competition", "match_id")
            .agg(F.max(F.struct("ts", "m", "ingested_at")).alias("v"))
            .select("competition", "match_id", "v.ts", "v.ingested_at", "v.m"))


def current_matches(state: DataFrame) -> DataFrame:
    """The published columns of the current-state table."""
    return state.select(
        "competition", "match_id", F.col("ts").alias("ingested_at"),
        F.col("m.status").alias("status"), kickoff_ts("m.utcDate").alias("match_timestamp"),
        F.col("m.homeTeam.id").alias("home_team_id"), F.col("m.awayTeam.id").alias("away_team_id"),
        F.col("m.score.fullTime.home").alias("home_score"),
        F.col("m.score.fullTime.away").alias("away_score"),
        F.col("m.score.winner").alias("winner"))


def upsert_by_date(spark: SparkSession, envelopes: DataFrame, root: str,
                   dates_per_commit: int = 1, max_commits: int | None = None) -> VersionedTable:
    """Merge the envelopes of each execution date into the stored state, in date order.

    Dates already in the commit log are skipped, so a stopped run resumes at
    the first unmerged date.  ``dates_per_commit`` merges several consecutive
    dates per commit (same result, fewer versions); ``max_commits`` stops
    early, as a stop between commits would.
    """
    table = VersionedTable(spark, root, STATE)
    done = table.committed_units()
    dates = sorted(r[0] for r in envelopes.select("execution_date").distinct().collect()
                   if r[0] is not None and r[0] not in done)
    groups = [dates[i:i + dates_per_commit] for i in range(0, len(dates), dates_per_commit)]
    for n, group in enumerate(groups):
        if max_commits is not None and n >= max_commits:
            break
        incoming = batch_state(envelopes.where(F.col("execution_date").isin(group)))
        table.commit(merge_state(table.read(), incoming), group)
    return table


# SQL statement of the resulting current-state table over a table named match_payloads.
CURRENT_MATCHES_SQL = FEED_SQL_CTE + """
SELECT competition, id AS match_id, ts AS ingested_at, m.status AS status,
       try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') AS match_timestamp,
       m.homeTeam.id AS home_team_id, m.awayTeam.id AS away_team_id,
       m.score.fullTime.home AS home_score, m.score.fullTime.away AS away_score,
       m.score.winner AS winner
FROM latest"""
