"""The cleaning job: landed envelopes -> gated, processed Parquet by kick-off month.

Steps: drop replayed envelopes (a batch is one (competition, ingested_at)),
gate every batch (reject it when it has no elements or a NULL match id),
flatten and derive the accepted batches, and replace the output with Parquet
partitioned by kick-off year and month.  Rejected batches give no rows; each is
stored with its counts in a table of its own.  A landed object that is not one
complete JSON document fails the run.

Run from the command line::

    spark-submit --py-files matchlake.zip matchlake/plans/clean.py --input-path raw/ --output-path processed/
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.flatten import processed_matches
from matchlake.operators.latest import drop_replays
from matchlake.operators.quality import BatchRejected, gate_batches
from matchlake.sources.lake import read_json_documents, read_raw_zone, spread, write_processed

log = logging.getLogger(__name__)

BATCH_KEYS = ["competition", "ingested_at"]


def clean_envelopes(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(processed rows of accepted batches, gate result of every batch).

    Replays are copies, so the gate is taken on the envelopes as they are
    (its counts reduce with ``max``) and reads only the match ids; the rows
    come from one copy of each accepted batch.
    """
    gate = gate_batches(envelopes)
    rejected = F.broadcast(gate.where(~F.col("passed")).select(*BATCH_KEYS))
    accepted = drop_replays(envelopes.join(rejected, BATCH_KEYS, "left_anti"))
    rows = processed_matches(spread(accepted, "competition"))
    return rows, gate


def run_clean(spark: SparkSession, envelopes: DataFrame, output_path: str,
              require_all: bool = False, rejected_path: str | None = None) -> DataFrame:
    """Gate, then write accepted batches; return the stored table of rejected batches.

    The table (competition, ingested_at, total_rows, null_match_ids) replaces the one
    at ``rejected_path``, by default the output path with ``-rejected`` appended, and is
    written first.  With ``require_all`` any rejected batch then fails the run
    (``BatchRejected``) before the output is touched.
    """
    rows, gate = clean_envelopes(envelopes)
    gate = gate.persist()
    rejected_path = rejected_path or f"{output_path.rstrip('/')}-rejected"
    rejected = gate.where(~F.col("passed")).select(*BATCH_KEYS, "total_rows", "null_match_ids")
    rejected.write.mode("overwrite").parquet(rejected_path)
    stored = spark.read.schema(rejected.schema).parquet(rejected_path)
    count = stored.count()
    if count:
        log.warning("rejected batches (no elements or a NULL match id): %d, listed in %s", count, rejected_path)
    if count and require_all:
        gate.unpersist()
        raise BatchRejected(f"{count} rejected batches, listed in {rejected_path}")
    write_processed(rows, output_path, arranged=True)
    gate.unpersist()
    return stored


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean landed match envelopes into Parquet.")
    parser.add_argument("--input-path", required=True,
                        help="JSON documents, or a raw zone with --input-format raw-zone")
    parser.add_argument("--output-path", required=True)
    parser.add_argument("--input-format", choices=["documents", "raw-zone"], default="documents")
    parser.add_argument("--require-all", action="store_true",
                        help="fail the run when any batch is rejected")
    parser.add_argument("--rejected-path", help="where to store the rejected batches (default: OUTPUT_PATH-rejected)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    from matchlake.session import build_session
    spark = build_session(app_name="matchlake-clean")
    if args.input_format == "raw-zone":
        envelopes = read_raw_zone(spark, args.input_path)
    else:
        envelopes = read_json_documents(spark, args.input_path).drop("object_path")
    run_clean(spark, envelopes, args.output_path, require_all=args.require_all,
              rejected_path=args.rejected_path)
    spark.stop()


if __name__ == "__main__":
    main()
