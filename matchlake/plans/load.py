"""Loading processed files into the warehouse's raw table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.sources import catalog
from matchlake.sources.lake import scan_parquet_prefix

log = logging.getLogger(__name__)


def warehouse_load(spark: SparkSession, processed_prefix: str, lake_root: str,
                   table: str = "raw_matches", namespace: str | None = None) -> DataFrame:
    """Truncate-load every Parquet file below ``processed_prefix`` into the raw table.

    All files are loaded, reruns and duplicate files included.  When the prefix
    holds no Parquet file a ``ValueError`` is raised before anything is written,
    so the table is left as it was.  Logs the loaded row count and returns, per
    ingested_at loaded, its rows and distinct matches.
    """
    rows = scan_parquet_prefix(spark, processed_prefix)
    count = catalog.truncate_load(spark, rows, lake_root, table, namespace)
    log.info("loaded %d rows from %s", count, processed_prefix)
    loaded = spark.table(catalog.qualified(namespace, table))
    return (loaded.groupBy("ingested_at")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("match_id").alias("matches")))
