"""Reports on landed JSON documents as such: the fields they hold, and published standings against results."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.history import standings_as_of_each_snapshot

# Documents are walked inside executors, which then need only pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def fields_of(body: str | None) -> Counter:
    """How often each (field path, type) occurs in a document; empty if it isn't exactly one JSON value."""
    found: Counter = Counter()
    try:
        rest = [("$", json.loads((body or "").removeprefix("\ufeff"), parse_constant=_not_json))]
    except (ValueError, RecursionError):
        return found
    while rest:
        path, value = rest.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            rest += [(f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            rest += [(f"{path}[]", v) for v in value]
    return found


def feed_schema_drift(documents: DataFrame) -> DataFrame:
    """Every field and type in documents (body, updated_at): how many hold it, how often, first and last sighting."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, seen in zip(batch.column("body"), batch.column("updated_at")):
                found = fields_of(body.as_py())
                yield pa.RecordBatch.from_arrays([
                    pa.array([f for f, _ in found], pa.string()), pa.array([t for _, t in found], pa.string()),
                    pa.array(found.values(), pa.int64()), pa.repeat(seen, len(found))],
                    ["field", "type", "occurrences", "seen"])

    return (documents.select("body", "updated_at").mapInArrow(walk, "field string, type string, occurrences long, seen timestamp")
            .groupBy("field", "type")
            .agg(F.count("*").alias("documents"), F.sum("occurrences").alias("occurrences"),
                 F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))


def reconcile_standings(matches: DataFrame, published: DataFrame) -> DataFrame:
    """Published standings against those computed from the same day's matches, team by team.

    ``matches`` holds competition, execution_date and data (one payload a day),
    ``published`` competition, execution_date and rows (team_id, played, points,
    goal_difference).  Days without both are left out.  Teams that only one side
    knows are listed; computed figures are 0 without a result.
    """
    day = ["competition", "execution_date"]
    keys = [*day, "team_id"]
    matches = matches.join(published.select(*day), day, "left_semi")
    listed = (published.join(matches.select(*day), day, "left_semi").select(*day, F.inline("rows"))
              .select(*keys, *[F.col(c).alias(f"published_{c}") for c in ("played", "points", "goal_difference")]))
    teams = (matches.select(*day, F.explode(F.concat("data.matches.homeTeam.id", "data.matches.awayTeam.id")).alias("team_id"))
             .where("team_id IS NOT NULL").distinct())
    table = (standings_as_of_each_snapshot(matches.withColumn("ingested_at", F.col("execution_date")))
             .select("competition", F.date_format("ingested_at", "yyyy-MM-dd").alias("execution_date"), "team_id",
                     *[F.col(c).alias(f"computed_{c}") for c in ("played", "points", "goal_difference")]))
    both = (teams.join(table, keys, "left").join(listed, keys, "full")
            .fillna(0, ["computed_played", "computed_points", "computed_goal_difference"]))
    pairs = [(f"published_{c}", f"computed_{c}") for c in ("played", "points", "goal_difference")]
    agrees = F.lit(True)
    for a, b in pairs:
        agrees = agrees & F.coalesce(F.col(a) == F.col(b), F.lit(False))
    return both.select(*keys, *[c for pair in pairs for c in pair], agrees.alias("agrees"))
