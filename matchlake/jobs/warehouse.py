"""Jobs over the warehouse's raw table of loaded match rows (``loaded_matches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import away_points, home_points, ingest_ts
from matchlake.functions import home_goal_diff as goal_diff
from matchlake.operators import quality
from matchlake.operators.latest import latest_by_ingest
from matchlake.operators.league import (
    away_stats as _away_stats,
    home_stats as _home_stats,
    join_home_away as _join_home_away,
    league_rank as _league_rank,
    team_totals as _team_totals,
)
from matchlake.plans import models
from matchlake.plans.marts import build_marts as build_all
from matchlake.plans.marts import materialize_tables, publish_model, status_counts
from matchlake.schemas import RAW_COLUMNS
from matchlake.session import checkpoint_root, scratch_path, use_utc
from matchlake.sources import catalog
from matchlake.sources.tables import read_loaded_matches, table_path


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    checkpoint_root(spark)
    return read_loaded_matches(spark, data_dir)


def _raw_table(spark: SparkSession, data_dir: str) -> str:
    """The stored rows under the name of a catalog table."""
    use_utc(spark)
    return catalog.register_table(spark, "loaded_matches", table_path(data_dir, "loaded_matches"))


def _published(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return publish_model(spark, _raw_table(spark, data_dir), model, scratch_path(spark, "warehouse"))


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.int_match_results(models.stg_matches(_raw(spark, data_dir)))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the raw table, read by name, with its 21 columns, duplicates included."""
    return catalog.table_scan(spark, _raw_table(spark, data_dir)).select(*RAW_COLUMNS)


def staging_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row projected to the 20 staged columns, ingest time as a timestamp."""
    return models.staging_cast(_raw(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest raw row of every match by ingest instant, all 21 columns."""
    return latest_by_ingest(_raw(spark, data_dir), "match_id").select(*RAW_COLUMNS)


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging model, published as a view over the raw table."""
    return _published(spark, data_dir, "stg_matches")


def finished_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged matches whose latest status is exactly FINISHED."""
    return models.finished_matches(models.stg_matches(_raw(spark, data_dir)))


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away points of every raw row from its home result."""
    return _raw(spark, data_dir).select(
        "match_id", "ingested_at", "home_result", home_points().alias("home_points"),
        away_points().alias("away_points"))


def home_goal_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home minus away score of every raw row."""
    return _raw(spark, data_dir).select(
        "match_id", "ingested_at", "home_score", "away_score",
        goal_diff().alias("home_goal_diff"))


def int_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results model, rebuilt as a table."""
    return _published(spark, data_dir, "int_match_results")


def fct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match fact table, rebuilt."""
    return _published(spark, data_dir, "fct_matches")


def home_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _home_stats(_results(spark, data_dir))


def away_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _away_stats(_results(spark, data_dir))


def join_home_away(spark: SparkSession, data_dir: str) -> DataFrame:
    results = _results(spark, data_dir)
    return _join_home_away(_home_stats(results), _away_stats(results))


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    results = _results(spark, data_dir)
    return _team_totals(_join_home_away(_home_stats(results), _away_stats(results)))


def league_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    results = _results(spark, data_dir)
    ranked = _league_rank(_team_totals(_join_home_away(_home_stats(results),
                                                       _away_stats(results))))
    return ranked.select("team_id", "team_name", "total_points", "goal_difference",
                         "league_position")


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked league table, pooled over all loaded matches and rebuilt as a table."""
    return _published(spark, data_dir, "dim_teams").orderBy("league_position", "team_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team ids occurring more than once in the league table."""
    return quality.check_unique(models.dim_teams(_results(spark, data_dir)), "team_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged status values outside the accepted list, with counts."""
    return quality.check_accepted_values(models.stg_matches(_raw(spark, data_dir)), "status")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten declared column checks of the models.

    Staging (one row per match) is checkpointed to the session's checkpoint
    folder first, so the ten checks and the models under them read it instead
    of deduplicating the raw table again for every check.
    """
    staged = models.stg_matches(_raw(spark, data_dir)).checkpoint()
    results = models.int_match_results(staged)
    built = {"stg_matches": staged, "int_match_results": results,
             "fct_matches": models.fct_matches(results), "dim_teams": models.dim_teams(results)}
    return quality.quality_report(built)


def rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: how reruns and duplicate files inflated the raw table.

    Exact copies collapse in one grouped count over all 21 columns (NULLs
    group together).  The distinct rows are then reduced per (date, match,
    instant) and per (date, match), where the struct maximum of (instant, rows)
    gives the rows of the latest instant, so rows superseded within the date
    are found without a join or a window.
    """
    raw = _raw(spark, data_dir)
    copies = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_instant = (copies.groupBy("execution_date", "match_id", ingest_ts("ingested_at").alias("ts"))
                   .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    per_match = (per_instant.groupBy("execution_date", "match_id")
                 .agg(F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
                      F.max(F.struct("ts", "rows")).getField("rows").alias("latest_rows")))
    per_date = per_match.groupBy("execution_date").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count("match_id").alias("matches"),
        F.sum(F.col("rows") - F.col("latest_rows")).alias("superseded"))
    loads = raw.groupBy("execution_date").agg(F.count_distinct("ingested_at").alias("loads"))
    return (per_date.join(loads, "execution_date")
            .select("execution_date", F.col("rows").cast("bigint").alias("rows"), "loads",
                    F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                    (F.col("rows") - F.col("distinct_rows")).cast("bigint")
                    .alias("exact_duplicates"),
                    "matches", F.col("superseded").cast("bigint").alias("superseded")))


# --- catalog jobs --------------------------------------------------------------------------

def table_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw table with all loaded rows (twice: a reload leaves the same table).

    The table first holds something with another schema, which the load replaces.
    """
    raw = _raw(spark, data_dir)
    lake_root = scratch_path(spark, "warehouse")
    catalog.truncate_load(spark, raw.select("match_id", "status"), lake_root)
    catalog.truncate_load(spark, raw, lake_root)
    catalog.truncate_load(spark, raw, lake_root)
    table = spark.table(catalog.qualified(None, "raw_matches"))
    return table.agg(F.count(F.lit(1)).alias("rows_loaded")).select(
        F.lit("raw_matches").alias("table_name"), "rows_loaded")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table models in their namespaces: results in the default, marts in 'mart'."""
    raw = _raw(spark, data_dir)
    lake_root = scratch_path(spark, "warehouse")
    layers = {"int_match_results": None, "fct_matches": " mart ", "dim_teams": " mart "}
    materialize_tables(spark, raw, lake_root, layers)
    return materialize_tables(spark, raw, lake_root, layers)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging published as a view keeps up with a reload of the raw table.

    Loads the rows of execution dates before 2026 into the raw table, creates
    the staging view, then replaces the raw table with all rows and reads the
    status counts through the unchanged view.
    """
    raw = _raw(spark, data_dir)
    lake_root = scratch_path(spark, "warehouse")
    catalog.truncate_load(spark, raw.where(F.col("execution_date") < "2026-01-01"), lake_root)
    view = catalog.materialize_staging_view(spark, catalog.qualified(None, "raw_matches"))
    catalog.truncate_load(spark, raw, lake_root)
    return status_counts(spark.table(view))


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table and build staging (view), results, facts and teams in 'mart'."""
    raw = _raw(spark, data_dir)
    lake_root = scratch_path(spark, "warehouse")
    catalog.truncate_load(spark, raw, lake_root)
    return build_all(spark, catalog.qualified(None, "raw_matches"), lake_root)
