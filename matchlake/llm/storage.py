"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.session import scratch_path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it back.

    Later steps read the stored rows, so Python work before this point runs
    once and a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(stored: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A stored list of keys, marked to go to all tasks if it has at most `most` rows.

    The other side of a join then stays where it is; with a longer list Spark
    shuffles both sides as usual.
    """
    return F.broadcast(stored) if stored.count() <= most else stored
