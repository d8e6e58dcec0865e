"""Structured Streaming over the payload feed.

The feed is a Parquet table of envelopes; new files in its folder are picked up
as they land (``maxFilesPerTrigger`` bounds a micro-batch).  Progress lives in
the query's checkpoint, so a stopped query restarts where it left off.

Current state (``run_latest_matches``)
    Each micro-batch is reduced to the latest version per match and merged
    into a versioned current-state table (``foreachBatch`` upsert).  The merge
    keeps the maximum of (ingest instant, element), so arrival order never
    decides and a micro-batch replayed after a failure changes nothing.

League tables (``run_league_table``)
    After each merge the per-competition league tables are recomputed from
    the (match-sized) current state and stored, so corrected, cancelled or
    awarded results are revised, never counted twice.

Hourly ingest counts (``ingest_counts_stream``)
    A windowed aggregation without a watermark: every row counts however late
    it arrives; the state is one row per competition and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import ingest_ts, match_count
from matchlake.operators.results import league_table_by_competition, result_columns
from matchlake.plans.upsert import STATE, batch_state, current_matches, merge_state
from matchlake.schemas import ENVELOPE, FINISHED
from matchlake.sources.lake import is_folder
from matchlake.sources.state import VersionedTable


def payload_stream(spark: SparkSession, table: str, max_files_per_trigger: int = 200) -> DataFrame:
    """Envelopes read as a stream from a Parquet table, a folder of files or a single one."""
    folder, name = (table, "*.parquet") if is_folder(spark, table) else table.rstrip("/").rsplit("/", 1)
    return (spark.readStream.schema(ENVELOPE)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("pathGlobFilter", name)
            .parquet(folder))


class StateMerger:
    """``foreachBatch`` sink merging each micro-batch into a versioned state table.

    A batch id already in the commit log is skipped, so a replayed micro-batch
    is applied once.  With ``league_root`` the league tables are rebuilt after
    every merge; they have their own log, so a stop between the two commits is
    made up for when the batch comes again.
    """

    def __init__(self, spark: SparkSession, state_root: str, league_root: str | None = None):
        self.table = VersionedTable(spark, state_root, STATE)
        self.league = (VersionedTable(spark, league_root, LEAGUE_SCHEMA)
                       if league_root else None)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        unit = f"batch-{batch_id}"
        if unit not in self.table.committed_units():
            self.table.commit(merge_state(self.table.read(), batch_state(batch)), [unit])
        if self.league is not None and unit not in self.league.committed_units():
            self.league.commit(league_from_state(self.table.read()), [unit])


def league_from_state(state: DataFrame) -> DataFrame:
    """Per-competition league tables from the current state of every match."""
    latest = state.select("competition", F.col("match_id").alias("id"), "ts", "m")
    res = result_columns(latest.where(F.col("m.status") == FINISHED))
    return league_table_by_competition(res)


LEAGUE_SCHEMA = ("competition string, team_id bigint, team_name string, total_matches bigint, "
                 "total_points bigint, goal_difference bigint, league_position bigint")


def _run(stream: DataFrame, sink, checkpoint: str, name: str) -> None:
    q = (stream.writeStream.queryName(name).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def run_latest_matches(spark: SparkSession, feed: str, state_root: str, checkpoint: str,
                       max_files_per_trigger: int = 200) -> DataFrame:
    """Consume everything available, merging into the current-state table; return it."""
    sink = StateMerger(spark, state_root)
    _run(payload_stream(spark, feed, max_files_per_trigger), sink, checkpoint, "latest_matches")
    state = sink.table.read()
    if state is None:
        return spark.createDataFrame([], STATE).transform(current_matches)
    return current_matches(state)


def run_league_table(spark: SparkSession, feed: str, state_root: str, league_root: str,
                     checkpoint: str, max_files_per_trigger: int = 200) -> DataFrame:
    """Consume everything available, keeping league tables current; return them."""
    sink = StateMerger(spark, state_root, league_root)
    _run(payload_stream(spark, feed, max_files_per_trigger), sink, checkpoint, "league_table")
    table = sink.league.read()
    return table if table is not None else spark.createDataFrame([], LEAGUE_SCHEMA)


def ingest_counts_stream(envelopes: DataFrame) -> DataFrame:
    """Envelopes and elements per competition and UTC hour of ingest (no watermark)."""
    return (envelopes.groupBy("competition",
                              F.window(ingest_ts("ingested_at"), "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("envelopes"),
                 F.sum(match_count()).cast("bigint").alias("elements"))
            .select("competition", F.col("w.start").alias("window_start"), "envelopes",
                    "elements"))


def run_ingest_counts(spark: SparkSession, feed: str, output: str, checkpoint: str,
                      max_files_per_trigger: int = 200) -> DataFrame:
    """Consume everything available; the complete result replaces ``output`` each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    counts = ingest_counts_stream(payload_stream(spark, feed, max_files_per_trigger))
    q = (counts.writeStream.queryName("ingest_counts").outputMode("complete")
         .foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(output)


# SQL statement of the final hourly counts over a table named match_payloads.
INGEST_COUNTS_SQL = """
SELECT competition, date_trunc('hour', CAST(ingested_at AS TIMESTAMP)) AS window_start,
       count(*) AS envelopes, CAST(coalesce(sum(len(data.matches)), 0) AS BIGINT) AS elements
FROM match_payloads GROUP BY ALL"""
