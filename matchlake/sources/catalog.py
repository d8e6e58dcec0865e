"""Warehouse tables and views in the Spark catalog.

The raw table is replaced on each load (truncate and load), models are fully
rebuilt on each build, and staging is a view that re-reads the raw table at
query time.  Tables are written as Parquet at an explicit location below a
lake root, so a rebuild in a new session never trips over files a previous
session's catalog no longer knows about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchlake.schemas import STAGED_COLUMNS

DEFAULT_NAMESPACE = "default"


def resolve_namespace(namespace: str | None) -> str:
    """A given namespace is trimmed and used as is; none (or blank) means the default."""
    if namespace is None or not namespace.strip():
        return DEFAULT_NAMESPACE
    return namespace.strip()


def ensure_namespace(spark: SparkSession, namespace: str, lake_root: str | None = None) -> None:
    """Create the namespace if absent (its folder below ``lake_root`` when given)."""
    where = f" LOCATION '{lake_root.rstrip('/')}/{namespace}.db'" if lake_root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def qualified(namespace: str | None, name: str) -> str:
    return f"`{resolve_namespace(namespace)}`.`{name}`"


def write_table(spark: SparkSession, rows: DataFrame, name: str, namespace: str | None,
                lake_root: str) -> int:
    """Replace table ``namespace.name`` wholly (contents and schema); return its row count.

    The count is gathered by an ``Observation`` during the write, so the rows
    are scanned once.
    """
    ns = resolve_namespace(namespace)
    ensure_namespace(spark, ns, lake_root)
    obs = Observation(f"rows_{ns}_{name}")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("overwrite").format("parquet")
     .option("path", f"{lake_root.rstrip('/')}/{ns}.db/{name}")
     .saveAsTable(qualified(ns, name)))
    return int(obs.get["rows"])


def truncate_load(spark: SparkSession, rows: DataFrame, lake_root: str,
                  table: str = "raw_matches", namespace: str | None = None) -> int:
    """Replace the raw warehouse table with ``rows``, taking their schema; return rows loaded."""
    return write_table(spark, rows, table, namespace, lake_root)


def register_table(spark: SparkSession, name: str, path: str, namespace: str | None = None) -> str:
    """Give stored Parquet files a table name without copying them; return the qualified name.

    An earlier registration under the name is replaced.  A table that holds its own
    data is left alone and raises ``ValueError``.
    """
    ns = resolve_namespace(namespace)
    ensure_namespace(spark, ns)
    table = qualified(ns, name)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not a registration of stored files")
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    return table


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a named table or view as the models do."""
    return spark.table(name)


def staging_view_sql(raw_table: str) -> str:
    """Spark SQL of the staging model over ``raw_table`` (latest row per match).

    Same rule as ``plans.models.stg_matches``: the row greatest on the ingest
    instant, then on the remaining columns in table order, NULL keys dropped.
    """
    raw_cols = [
        "ingested_at", "execution_date", "match_id", "match_date", "status", "matchday",
        "stage", "home_team_id", "home_team_name", "home_team_short", "away_team_id",
        "away_team_name", "away_team_short", "home_score", "away_score", "home_score_ht",
        "away_score_ht", "winner", "match_timestamp", "total_goals", "home_result",
    ]
    packed = ", ".join(["CAST(ingested_at AS TIMESTAMP) AS _o0"] + raw_cols)
    staged = ", ".join(
        "CAST(l.ingested_at AS TIMESTAMP) AS ingested_at" if c == "ingested_at" else f"l.{c}"
        for c in STAGED_COLUMNS)
    return (f"SELECT {staged} FROM (SELECT max(struct({packed})) AS l FROM {raw_table} "
            f"WHERE match_id IS NOT NULL GROUP BY match_id)")


def create_view(spark: SparkSession, name: str, sql: str, namespace: str | None = None,
                lake_root: str | None = None) -> str:
    """Create or replace a catalog view; it re-reads its tables whenever it is queried."""
    ns = resolve_namespace(namespace)
    ensure_namespace(spark, ns, lake_root)
    view = qualified(ns, name)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {sql}")
    return view


def materialize_staging_view(spark: SparkSession, raw_table: str, name: str = "stg_matches",
                             namespace: str | None = None, lake_root: str | None = None) -> str:
    """Publish staging as a view over the raw table."""
    return create_view(spark, name, staging_view_sql(raw_table), namespace, lake_root)


TABLE_TRUNCATE_LOAD_SQL = "SELECT 'raw_matches' AS table_name, count(*) AS rows_loaded FROM loaded_matches"
