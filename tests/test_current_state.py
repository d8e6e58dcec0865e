"""Current-state upserts and streams: order, replays and restarts change nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from matchlake.operators.latest import latest_match_state, latest_results
from matchlake.operators.results import league_table_by_competition, result_columns
from matchlake.plans.names import update_name_history
from matchlake.plans.upsert import batch_state, current_matches, merge_state, upsert_by_date
from matchlake.sources.tables import read_payloads
from matchlake.streaming import feed as streams
from oracle import spark_rows


def fresh() -> str:
    return tempfile.mkdtemp(prefix="matchlake-test-")


def expected(env):
    return sorted(spark_rows(current_matches(
        latest_match_state(env).withColumnRenamed("id", "match_id"))))


def test_merge_is_order_free_and_idempotent(spark, sf_small):
    env = read_payloads(spark, sf_small)
    early = batch_state(env.where(F.col("execution_date") < "2026-01-01"))
    late = batch_state(env.where(F.col("execution_date") >= "2026-01-01"))
    a = merge_state(merge_state(None, early), late)
    b = merge_state(merge_state(merge_state(None, late), early), late)
    assert sorted(spark_rows(current_matches(a))) == sorted(spark_rows(current_matches(b)))
    assert sorted(spark_rows(current_matches(a))) == expected(env)


def test_upsert_resumes_at_first_unmerged_date(spark, sf_small):
    env = read_payloads(spark, sf_small)
    root = fresh()
    upsert_by_date(spark, env, root, dates_per_commit=2, max_commits=2)
    partial = upsert_by_date(spark, env, root, dates_per_commit=2, max_commits=0)
    assert partial.current_version() == 2
    table = upsert_by_date(spark, env, root, dates_per_commit=2)
    n_dates = env.select("execution_date").distinct().count()
    assert len(table.committed_units()) == n_dates
    assert sorted(spark_rows(current_matches(table.read()))) == expected(env)
    again = upsert_by_date(spark, env, root, dates_per_commit=2)
    assert again.current_version() == table.current_version()


def test_stream_restart_gives_same_state(spark, sf_small):
    env = read_payloads(spark, sf_small)
    root = fresh()
    args = (spark, f"{sf_small}/match_payloads.parquet", f"{root}/state", f"{root}/ck")
    first = sorted(spark_rows(streams.run_latest_matches(*args)))
    second = sorted(spark_rows(streams.run_latest_matches(*args)))
    assert first == second == expected(env)


def test_stream_ingest_counts_no_double_counting(spark, sf_small):
    env = read_payloads(spark, sf_small)
    root = fresh()
    args = (spark, f"{sf_small}/match_payloads.parquet", f"{root}/out", f"{root}/ck")
    streams.run_ingest_counts(*args)
    again = streams.run_ingest_counts(*args)
    total = again.agg(F.sum("envelopes")).first()[0]
    assert total == env.count()


def test_stream_over_a_folder_with_a_stop_between_its_commits(spark, sf_small, monkeypatch):
    """Several files, newest rows first; the league tables of the second batch are lost at first."""
    env = read_payloads(spark, sf_small)
    root = fresh()
    env.orderBy(F.col("ingested_at").desc()).coalesce(1).write.option("maxRecordsPerFile", 1 + env.count() // 4).parquet(
        f"{root}/feed.parquet")
    args = (spark, f"{root}/feed.parquet", f"{root}/state", f"{root}/league", f"{root}/ck", 1)
    commit = streams.VersionedTable.commit

    def stopped(table, rows, units):
        if table.root.endswith("league") and table.current_version() == 1:
            raise RuntimeError("stopped between the commits")
        return commit(table, rows, units)

    monkeypatch.setattr(streams.VersionedTable, "commit", stopped)
    with pytest.raises(Exception, match="stopped between the commits"):
        streams.run_league_table(*args)
    monkeypatch.undo()
    got = sorted(spark_rows(streams.run_league_table(*args)), key=str)
    assert got == sorted(spark_rows(league_table_by_competition(result_columns(latest_results(env)))), key=str)
    assert streams.VersionedTable(spark, f"{root}/league", streams.LEAGUE_SCHEMA).current_version() == 4


def test_name_history_counts_each_snapshot_once(spark, sf_small):
    env = read_payloads(spark, sf_small)
    root, whole = fresh(), fresh()
    update_name_history(spark, env.where("competition > 'C'"), root)
    # made-up leftover of a run that died before its commit
    env.selectExpr("competition", "cast(ingested_at AS timestamp) AS ts").write.parquet(f"{root}/snapshots/version=2")
    for part in (env.where("execution_date > '2025-12-01'"), env, env):
        got = update_name_history(spark, part, root)
    assert sorted(spark_rows(got)) == sorted(spark_rows(update_name_history(spark, env, whole)))
