"""Jobs keeping the current state of the feed: date-by-date upserts and streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans.upsert import current_matches, upsert_by_date
from matchlake.session import scratch_path, use_utc
from matchlake.sources.tables import read_payloads, table_path
from matchlake.streaming import feed as streams


def upsert_latest_matches(spark: SparkSession, data_dir: str, commits: int = 2) -> DataFrame:
    """Merge each execution date's matches into a stored current-state table, in date order.

    The run is split into two sessions of work (the second resumes at the
    first unmerged date) and about ``commits`` commits in all.
    """
    use_utc(spark)
    env = read_payloads(spark, data_dir)
    root = scratch_path(spark, "current-state")
    n_dates = env.select("execution_date").distinct().count()
    per_commit = max(1, math.ceil(n_dates / commits))
    upsert_by_date(spark, env, root, dates_per_commit=per_commit, max_commits=commits // 2)
    table = upsert_by_date(spark, env, root, dates_per_commit=per_commit)
    state = table.read()
    return current_matches(state)


def _stream_roots(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return root, f"{root}/checkpoint"


def stream_latest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every match from the feed read as a stream, restarted once."""
    use_utc(spark)
    root, ck = _stream_roots(spark, "stream-latest")
    args = (spark, table_path(data_dir, "match_payloads"), f"{root}/state", ck)
    streams.run_latest_matches(*args)
    return streams.run_latest_matches(*args)


def stream_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-competition league tables kept current from the streamed feed, restarted once."""
    use_utc(spark)
    root, ck = _stream_roots(spark, "stream-league")
    args = (spark, table_path(data_dir, "match_payloads"), f"{root}/state", f"{root}/league", ck)
    streams.run_league_table(*args)
    return streams.run_league_table(*args)


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly envelope and element counts from the streamed feed, restarted once."""
    use_utc(spark)
    root, ck = _stream_roots(spark, "stream-counts")
    args = (spark, table_path(data_dir, "match_payloads"), f"{root}/counts", ck)
    streams.run_ingest_counts(*args)
    return streams.run_ingest_counts(*args)
