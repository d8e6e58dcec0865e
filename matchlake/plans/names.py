"""A stored history of team names that grows with every snapshot merged into it.

Layout below ``root``: the history as a versioned table, and in
``snapshots/version=<n>/`` the snapshots that version n added.  A snapshot is
merged once, however often it is delivered; one left over from a run that died
before its commit is merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import ingest_ts
from matchlake.operators.history import merge_name_history, name_history, team_sightings
from matchlake.sources.state import VersionedTable

HISTORY = ("competition string, team_id bigint, name string, first_seen timestamp, last_seen timestamp, "
           "snapshots bigint, is_current boolean")
_SNAPSHOT = "competition string, ts timestamp"


def update_name_history(spark: SparkSession, envelopes: DataFrame, root: str) -> DataFrame:
    """Merge the snapshots of ``envelopes`` that are new into the history; return the whole history."""
    table = VersionedTable(spark, root, HISTORY)
    version = table.current_version()
    keyed = envelopes.withColumn("ts", ingest_ts("ingested_at"))
    if version:
        merged = spark.read.schema(_SNAPSHOT).parquet(*[f"{root}/snapshots/version={v}" for v in range(1, version + 1)])
        keyed = keyed.join(merged, ["competition", "ts"], "left_anti")
    snapshots = f"{root}/snapshots/version={version + 1}"
    keyed.select("competition", "ts").distinct().write.mode("overwrite").parquet(snapshots)
    if not version or spark.read.schema(_SNAPSHOT).parquet(snapshots).limit(1).count():
        history = merge_name_history(table.read(), name_history(team_sightings(keyed)))
        table.commit(history, [f"snapshots-{version + 1}"])
    return table.read()
