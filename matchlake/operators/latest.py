"""Latest version per key.

The feed re-sends every match in every snapshot, so most jobs first keep one
version per match.  Instead of ``row_number()`` over a window (a full sort of
every version), the latest version is found with an aggregate: ``max`` over a
struct whose leading fields are the ordering keys and whose remaining fields
are the row itself.  Struct comparison is field by field with NULL smallest,
which is exactly "greatest ordering key, then greatest remaining columns,
NULLs last".  The aggregate runs partially before the shuffle, so a key with
millions of versions (reruns, a heavily polled competition) is collapsed to one
row per map task before anything moves across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import ingest_ts
from matchlake.operators.flatten import explode_matches

_LATEST = "_latest"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``keys``: the greatest on ``order_by``, then on ``columns``.

    ``columns`` (default: all columns, in table order) are the values carried
    and the tie-breakers after ``order_by``; the kept row wins whole, its NULLs
    are not filled from older rows.  Rows whose key is NULL form their own group;
    filter them first where they must be dropped.
    """
    columns = list(columns or df.columns)
    order_names = [f"_o{i}" for i in range(len(order_by))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order_by, order_names)],
                      *[F.col(c) for c in columns])
    group_keys = [k for k in keys]
    agg = df.groupBy(*group_keys).agg(F.max(packed).alias(_LATEST))
    out = [F.col(f"{_LATEST}.{c}").alias(c) for c in columns]
    extra_keys = [k for k in group_keys if k not in columns]
    return agg.select(*extra_keys, *out)


def latest_by_ingest(raw: DataFrame, key: str = "match_id") -> DataFrame:
    """Latest row per ``key`` by ``ingested_at`` compared as a timestamp.

    NULL keys are dropped (the predicate reaches the Parquet scan); ties on the
    instant go to the row greatest on the remaining columns in table order.
    """
    return latest_per_key(raw.where(F.col(key).isNotNull()), [key],
                          [ingest_ts("ingested_at")])


def drop_replays(envelopes: DataFrame, batch_keys: Sequence[str] = ("competition", "ingested_at")
                 ) -> DataFrame:
    """Keep one copy of every batch (replays are exact copies of an envelope).

    Rows are told apart by their keys alone, so the result depends neither on
    how the input is partitioned nor on the join that Spark picks.  Rows with a
    NULL key belong to no batch and are left out.  Only batches that landed more
    than once are shuffled; their keys go to every task.
    """
    keys = list(batch_keys)
    keyed = envelopes.dropna(subset=keys)
    repeated = F.broadcast(keyed.groupBy(*keys).count().where("count > 1").select(*keys))
    return (keyed.join(repeated, keys, "left_anti")
            .unionByName(keyed.join(repeated, keys, "left_semi").dropDuplicates(keys)).select(*envelopes.columns))


def match_elements(envelopes: DataFrame, *carry: str) -> DataFrame:
    """Exploded elements with a non-NULL id, plus ``ts`` (ingest instant) and ``id``."""
    return (explode_matches(envelopes, "competition", "ingested_at", *carry)
            .where(F.col("m.id").isNotNull())
            .select("competition", "ingested_at", *carry,
                    ingest_ts("ingested_at").alias("ts"), F.col("m.id").alias("id"), "m"))


def latest_match_state(envelopes: DataFrame) -> DataFrame:
    """Current state of every match in the feed.

    For each (competition, id), the element from the envelope with the greatest
    ingest instant; among elements of that instant, the greatest in element
    field order.  Columns: competition, id, ts (ingest timestamp), ingested_at
    (its text) and m (the element struct).

    The ids alone tell the newest instant of every match.  Only envelopes of such
    instants are then read whole, a few of all snapshots, as each repeats most matches.
    """
    newest = (envelopes.select("competition", ingest_ts("ingested_at").alias("ts"), F.explode("data.matches.id").alias("id"))
              .where("id IS NOT NULL").groupBy("competition", "id").agg(F.max("ts").alias("ts")))
    instants = newest.select(F.col("competition").alias("_competition"), F.col("ts").alias("_ts")).distinct()
    elements = match_elements(envelopes.join(
        F.broadcast(instants), F.col("competition").eqNullSafe(F.col("_competition"))
        & ingest_ts("ingested_at").eqNullSafe(F.col("_ts")), "left_semi"))
    packed = F.struct("ts", "m", "ingested_at")
    return (elements.groupBy("competition", "id")
            .agg(F.max(packed).alias(_LATEST))
            .select("competition", "id", f"{_LATEST}.ts", f"{_LATEST}.ingested_at",
                    f"{_LATEST}.m"))


def latest_results(envelopes: DataFrame) -> DataFrame:
    """Current states whose status is exactly ``FINISHED``, chosen after deduplication."""
    return latest_match_state(envelopes).where(F.col("m.status") == "FINISHED")


def appearances(envelopes: DataFrame) -> DataFrame:
    """One appearance per (competition, id, ingest instant).

    Replays and elements repeated inside one array collapse into one appearance,
    the greatest in element field order.  Columns: competition, id, ts, day,
    ingested_at, m.

    Elements are shuffled once, by (competition, id, UTC day of ingest): a match
    polled for a long time is spread over its days instead of one task.  ``day``
    is kept so per-day windows downstream reuse that partitioning.
    """
    elements = (match_elements(envelopes)
                .withColumn("day", F.to_date("ts"))
                .repartition("competition", "id", "day"))
    return (elements.groupBy("competition", "id", "day", "ts")
            .agg(F.max(F.struct("m", "ingested_at")).alias(_LATEST))
            .select("competition", "id", "ts", "day", f"{_LATEST}.ingested_at", f"{_LATEST}.m"))


def reports(envelopes: DataFrame, value: Column) -> DataFrame:
    """One value per (competition, id, ingest instant): competition, id, month, ts and value.

    Of several elements of one instant, the one with the greatest value counts, so
    the value must start with the fields that tell elements apart.  Only the value is
    shuffled, not the element, by month of ingest: a match polled for a long time is
    spread over its months.
    """
    rows = match_elements(envelopes, *[c for c in ("repeats",) if c in envelopes.columns])
    return (rows.select("competition", "id", F.trunc("ts", "month").alias("month"), "ts", value.alias("value"))
            .repartition("competition", "id", "month")
            .groupBy("competition", "id", "month", "ts").agg(F.max("value").alias("value")))


def state_reports(envelopes: DataFrame) -> DataFrame:
    """competition, id, month, ts and the tracked state ``s`` of every report of a match.

    The fields between kick-off and score only decide between elements of one id in
    the same array, so they are carried for envelopes that repeat an id.
    """
    ids = F.col("data.matches.id")
    between = F.when(F.col("repeats"), F.struct("m.matchday", "m.stage", "m.homeTeam", "m.awayTeam"))
    value = F.struct("m.utcDate", "m.status", between.alias("between"), "m.score.winner", "m.score.fullTime")
    found = reports(envelopes.withColumn("repeats", F.size(F.array_distinct(ids)) < F.size(ids)), value)
    return found.select("competition", "id", "month", "ts", F.struct(
        F.col("value.status").alias("status"), F.col("value.utcDate").alias("utc_date"),
        F.col("value.fullTime.home").alias("home_score"), F.col("value.fullTime.away").alias("away_score"),
        F.col("value.winner").alias("winner")).alias("s"))


# --- The same rules in SQL over a table named match_payloads --------------------------

# Element fields in provider order, each descending with NULLs last: the tie-break
# among versions of one match seen at the same instant.
ELEMENT_ORDER_SQL = ", ".join(f"m.{f} DESC NULLS LAST" for f in [
    "id", "utcDate", "status", "matchday", "stage", "homeTeam.id", "homeTeam.name",
    "homeTeam.shortName", "awayTeam.id", "awayTeam.name", "awayTeam.shortName",
    "score.winner", "score.fullTime.home", "score.fullTime.away", "score.halfTime.home",
    "score.halfTime.away"])

FEED_SQL_CTE = f"""
WITH elements AS (
    SELECT competition, ingested_at, execution_date, CAST(ingested_at AS TIMESTAMP) AS ts,
           unnest(data.matches) AS m
    FROM match_payloads
),
latest AS (
    SELECT competition, m.id AS id, ts, ingested_at, m FROM (
        SELECT *, row_number() OVER (PARTITION BY competition, m.id
                                     ORDER BY ts DESC, {ELEMENT_ORDER_SQL}) AS rn
        FROM elements WHERE m.id IS NOT NULL)
    WHERE rn = 1
),
results AS (
    SELECT competition, id AS match_id, ts, m.utcDate AS utc_date,
           try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') AS kickoff, m.matchday AS matchday,
           m.homeTeam.id AS home_team_id, m.homeTeam.name AS home_team_name,
           m.awayTeam.id AS away_team_id, m.awayTeam.name AS away_team_name,
           m.score.fullTime.home AS home_score, m.score.fullTime.away AS away_score,
           m.score.halfTime.home AS home_score_ht, m.score.halfTime.away AS away_score_ht,
           m.score.winner AS winner
    FROM latest WHERE m.status = 'FINISHED'
),
appearances AS (
    SELECT competition, m.id AS id, ts, ingested_at, m FROM (
        SELECT *, row_number() OVER (PARTITION BY competition, m.id, ts
                                     ORDER BY {ELEMENT_ORDER_SQL}) AS rn
        FROM elements WHERE m.id IS NOT NULL)
    WHERE rn = 1
)
"""
