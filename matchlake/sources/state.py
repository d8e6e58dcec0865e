"""A current-state table kept as numbered Parquet versions plus a commit log.

Plain Parquet has no MERGE, so each merge writes a complete new version of
the (match-sized) state and then records the commit.  Readers follow the
commit log, so a run that died between the two writes leaves no visible
partial state; the next run redoes the merge, which is idempotent.

Layout below ``root``::

    state/version=<n>/      the table as of commit n
    commits/                one row per merged unit: version, unit (a date or a batch id)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = T.StructType([T.StructField("version", T.LongType()),
                        T.StructField("unit", T.StringType())])


class VersionedTable:
    """Numbered versions of one table under ``root`` with a commit log."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def commits(self) -> DataFrame:
        path = f"{self.root}/commits"
        if not self._exists(path):
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).parquet(path)

    def committed_units(self) -> set[str]:
        """Units already merged (the commit log is one row per unit, small)."""
        return {r["unit"] for r in self.commits().select("unit").distinct().collect()}

    def current_version(self) -> int:
        row = self.commits().agg(F.max("version").alias("v")).collect()[0]
        return int(row["v"]) if row["v"] is not None else 0

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table as of ``version`` (default: the last commit); None before the first."""
        v = self.current_version() if version is None else version
        if v == 0:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/state/version={v}")

    def commit(self, table: DataFrame, units: list[str]) -> int:
        """Write ``table`` as the next version, then log ``units`` as merged into it."""
        v = self.current_version() + 1
        table.write.mode("overwrite").parquet(f"{self.root}/state/version={v}")
        log = self.spark.createDataFrame([(v, u) for u in units], COMMITS)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return v
