"""Checking the provider's published standings against its own match results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.documents import reconcile_standings
from matchlake.plans.rebuild import judged_objects
from matchlake.sources.lake import BOM, current_objects, is_one_document

_PATH = r"^raw/([^/]+)/(matches|standings)/year=(\d{4})/month=(\d{2})/day=(\d{2})/\2\.json$"
_STANDINGS = ("data struct<standings:array<struct<type:string,table:array<struct<team:struct<id:bigint>,playedGames:bigint,"
              "points:bigint,goalDifference:bigint>>>>>")


def _of_kind(landed: DataFrame, kind: str) -> DataFrame:
    """Objects of one kind with the competition and date of their paths; other paths are left out."""
    part = lambda n: F.regexp_extract("object_path", _PATH, n)
    return (landed.where(part(2) == kind).withColumn("competition", part(1))
            .withColumn("execution_date", F.concat_ws("-", part(3), part(4), part(5)))
            .where(F.col("execution_date").try_cast("date").isNotNull()))


def judged_standings(landed: DataFrame) -> DataFrame:
    """Current standings objects: the rows of their total tables, and the reason to reject each, or NULL."""
    text = F.regexp_replace("body", f"^{BOM}", "")
    whole = is_one_document(text)
    total = F.filter("parsed.data.standings", lambda s: s["type"] == "TOTAL")
    rows = F.transform(F.flatten(F.transform(total, lambda s: F.coalesce(s["table"], F.array()))), lambda t: F.struct(
        t["team"]["id"].alias("team_id"), t["playedGames"].alias("played"), t["points"].alias("points"),
        t["goalDifference"].alias("goal_difference")))
    ids = F.col("rows.team_id")
    reason = (F.when(~F.col("whole"), "malformed").when(F.coalesce(F.size("rows"), F.lit(0)) < 1, "no_standings")
              .when(F.exists(ids, lambda i: i.isNull()), "null_team_id")
              .when(F.size(F.array_distinct(ids)) < F.size(ids), "repeated_team_id"))
    return (current_objects(landed).withColumn("whole", whole)
            .withColumn("parsed", F.when(whole, F.from_json(text, _STANDINGS))).withColumn("rows", rows)
            .withColumn("reason", reason))


def check_standings(spark: SparkSession, landed: DataFrame, rejected_path: str) -> DataFrame:
    """Compare each day's published standings with its matches; store unusable objects with path and reason."""
    matches = judged_objects(_of_kind(landed, "matches"))
    standings = judged_standings(_of_kind(landed, "standings"))
    aside = ["object_path", "generation", "reason", "body"]
    (matches.select(*aside).unionByName(standings.select(*aside)).where("reason IS NOT NULL")
     .write.mode("overwrite").parquet(rejected_path))
    return reconcile_standings(
        matches.where("reason IS NULL").select("competition", "execution_date", "envelope.data"),
        standings.where("reason IS NULL").select("competition", "execution_date", "rows"))
