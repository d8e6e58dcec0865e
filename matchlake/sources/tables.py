"""Readers for the feed's stored tables.

``match_payloads`` holds one row per fetched API response (envelope),
``loaded_matches`` the warehouse's raw table of processed match rows and
``landed_files`` the raw-zone JSON objects as text.  Each is a Parquet
dataset named ``<name>.parquet`` inside a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from matchlake.schemas import ENVELOPE, RAW_MATCHES

#: Rows of a stored table that a task decodes at a time.  An envelope holds a whole season, so the
#: usual 4096 of them would take gigabytes of memory.
_ROWS_AT_ONCE = 128
_BATCH_SIZE = "spark.sql.parquet.columnarReaderBatchSize"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _reader(spark: SparkSession) -> DataFrameReader:
    """A reader for tables of large rows; Spark takes the number of rows to decode from the session."""
    spark.conf.set(_BATCH_SIZE, min(int(spark.conf.get(_BATCH_SIZE)), _ROWS_AT_ONCE))
    return spark.read


def read_payloads(spark: SparkSession, data_dir: str, table: str = "match_payloads") -> DataFrame:
    """Fetched envelopes, read with the declared envelope schema."""
    return _reader(spark).schema(ENVELOPE).parquet(table_path(data_dir, table))


def read_all_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes of the large feed and of the regional leagues (``regional_payloads``) together."""
    return read_payloads(spark, data_dir).unionByName(read_payloads(spark, data_dir, "regional_payloads"))


def read_loaded_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the warehouse's raw table, with its 21 declared columns."""
    return spark.read.schema(RAW_MATCHES).parquet(table_path(data_dir, "loaded_matches"))


def read_landed_files(spark: SparkSession, data_dir: str, table: str = "landed_files") -> DataFrame:
    """Raw-zone objects as text: object_path, generation, updated_at, body.

    ``league_files`` holds those of small leagues, matches and published standings.
    """
    return _reader(spark).parquet(table_path(data_dir, table))
