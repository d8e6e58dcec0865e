"""The daily run: one competition's snapshot of one execution date, raw zone to checked marts.

Steps, in one Spark application:

1. read only the competition's folder of date D in the raw zone;
2. take the competition's latest landing of D and gate it (no elements or a
   NULL match id fails the run before anything is written);
3. publish its processed rows for D, replacing that date only;
4. truncate-load the raw table from D's published files;
5. build the staging view and the model tables in the mart namespace and
   write the quality report.

Rerunning a date gives the same outputs.

Run from the command line::

    spark-submit --py-files matchlake.zip matchlake/plans/daily.py --raw-root raw/ --processed-root processed/ \
        --lake-root warehouse/ --execution-date 2026-06-10 --competition PL
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators.quality import BatchRejected
from matchlake.plans.clean import clean_envelopes
from matchlake.plans.marts import MART_NAMESPACE, build_marts
from matchlake.schemas import RAW_COLUMNS
from matchlake.session import checkpoint_root
from matchlake.sources import catalog
from matchlake.sources.lake import latest_landing, publish_processed, read_published, read_raw_zone


def daily_match_load(spark: SparkSession, raw_root: str, processed_root: str, lake_root: str,
                     execution_date: str, competition: str = "PL",
                     namespace: str = MART_NAMESPACE) -> DataFrame:
    """Run the daily load for (competition, execution_date); return the league table."""
    checkpoint_root(spark)  # names the folder that checkpoints go to
    # The date's objects hold every competition, so they are parsed once, not again for each step.
    snap = read_raw_zone(spark, raw_root, execution_date, competition).checkpoint()
    batch = latest_landing(snap.select("ingested_at", "execution_date", "source",
                                       "competition", "data"))
    rows, gate = clean_envelopes(batch)
    verdict = gate.collect()
    if not verdict or not all(r["passed"] for r in verdict):
        detail = ", ".join(f"{r['ingested_at']}: {r['total_rows']} rows, "
                           f"{r['null_match_ids']} NULL ids" for r in verdict) or "no landing"
        raise BatchRejected(f"{competition} {execution_date} rejected ({detail})")
    publish_processed(spark, rows, processed_root, [execution_date])
    published = read_published(spark, processed_root, [execution_date]).select(*RAW_COLUMNS)
    catalog.truncate_load(spark, published, lake_root)
    build_marts(spark, catalog.qualified(None, "raw_matches"), lake_root, namespace)
    return spark.table(catalog.qualified(namespace, "dim_teams"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the daily load for one execution date.")
    parser.add_argument("--raw-root", required=True)
    parser.add_argument("--processed-root", required=True)
    parser.add_argument("--lake-root", required=True, help="location of the warehouse tables")
    parser.add_argument("--execution-date", required=True)
    parser.add_argument("--competition", default="PL")
    args = parser.parse_args(argv)
    from matchlake.session import build_session
    spark = build_session(app_name="matchlake-daily")
    table = daily_match_load(spark, args.raw_root, args.processed_root, args.lake_root,
                             args.execution_date, args.competition)
    table.show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
