"""What late runs corrected, and which moved matches were cancelled in the end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import ingest_ts, kickoff_ts
from matchlake.operators.history import changes_in_match, previous_in_match
from matchlake.operators.latest import ELEMENT_ORDER_SQL, match_elements, reports
from matchlake.schemas import FINISHED

CANCELLED = "CANCELLED"


def _appearances_where(envelopes: DataFrame, condition: Column, *carry: str) -> DataFrame:
    """Elements that meet a condition, one per (competition, id, ts): the greatest in field order."""
    return (match_elements(envelopes, *carry).where(condition).withColumn("month", F.trunc("ts", "month"))
            .groupBy("competition", "id", "month", "ts").agg(F.max("m").alias("m"), *[F.max(c).alias(c) for c in carry]))


def late_landing_corrections(envelopes: DataFrame) -> DataFrame:
    """Per competition with late runs: their number, the results they corrected and the matches concerned.

    A run is late when it landed on a later UTC day than its execution date.
    """
    late = F.to_date(ingest_ts("ingested_at")) > F.to_date("execution_date")
    runs = (envelopes.where(late).groupBy("competition").agg(F.count_distinct("ingested_at").alias("late_runs")))
    score = F.struct("m.score.fullTime.home", "m.score.fullTime.away", "m.score.winner")
    reports = _appearances_where(envelopes.withColumn("late", late), F.col("m.status") == FINISHED, "late").select(
        "competition", "id", "ts", "month", "late", score.alias("score"))
    corrected = previous_in_match(reports, "score").where(
        F.col("late") & F.col("prev_score").isNotNull() & ~F.col("score").eqNullSafe(F.col("prev_score")))
    counts = corrected.groupBy("competition").agg(F.count("*").alias("corrections"), F.count_distinct("id").alias("matches"))
    return runs.join(counts, "competition", "left").fillna(0, ["corrections", "matches"])


def rescheduled_then_cancelled(envelopes: DataFrame) -> DataFrame:
    """Cancelled matches whose kick-off had moved before: the last move and the start of the final cancellation."""
    seen = reports(envelopes, F.when(F.col("m.status").isNotNull(), F.struct("m.utcDate", "m.status"))).where(
        "value IS NOT NULL").select("competition", "id", "month", "ts", F.struct(
            (F.col("value.status") == CANCELLED).alias("cancelled"), kickoff_ts("value.utcDate").alias("kickoff")).alias("s"))
    match = Window.partitionBy("competition", "id")
    before = match.orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    steps = (changes_in_match(seen, "s").select("competition", "id", "ts", "s.*")
             .withColumn("moved", F.col("kickoff") != F.last("kickoff", ignorenulls=True).over(before))
             .withColumn("last_active", F.max(F.when(~F.col("cancelled"), F.col("ts"))).over(match)))
    ended = F.col("cancelled") & (F.col("last_active").isNull() | (F.col("ts") > F.col("last_active")))
    return (steps.withColumn("cancelled_at", F.min(F.when(ended, F.col("ts"))).over(match))
            .where("moved AND ts < cancelled_at").groupBy("competition", F.col("id").alias("match_id"), "cancelled_at")
            .agg(F.max("ts").alias("moved_at")).select("competition", "match_id", "moved_at", "cancelled_at"))


# --- SQL statements over tables named match_payloads and regional_payloads --------------

_REPORTS_SQL = f"""
WITH envelopes AS (SELECT * FROM match_payloads UNION ALL SELECT * FROM regional_payloads),
elements AS (
    SELECT competition, CAST(ingested_at AS TIMESTAMP) AS ts, execution_date, unnest(data.matches) AS m FROM envelopes
),
seen AS (
    SELECT competition, m.id AS id, ts, execution_date, m FROM (
        SELECT *, row_number() OVER (PARTITION BY competition, m.id, ts ORDER BY {ELEMENT_ORDER_SQL}) AS rn
        FROM elements WHERE m.id IS NOT NULL AND {{condition}})
    WHERE rn = 1
)"""

LATE_LANDING_CORRECTIONS_SQL = _REPORTS_SQL.format(condition="m.status = 'FINISHED'") + """,
states AS (
    SELECT competition, id, ts, CAST(ts AS DATE) > CAST(execution_date AS DATE) AS late,
           {'h': m.score.fullTime.home, 'a': m.score.fullTime.away, 'w': m.score.winner} AS s FROM seen
),
steps AS (SELECT *, lag(s) OVER w AS p, row_number() OVER w AS n FROM states WINDOW w AS (PARTITION BY competition, id ORDER BY ts)),
late AS (SELECT competition, id FROM steps WHERE late AND n > 1 AND s IS DISTINCT FROM p),
runs AS (
    SELECT competition, count(DISTINCT ingested_at) AS late_runs FROM envelopes
    WHERE CAST(CAST(ingested_at AS TIMESTAMP) AS DATE) > CAST(execution_date AS DATE) GROUP BY competition
)
SELECT competition, late_runs, (SELECT count(*) FROM late l WHERE l.competition = r.competition) AS corrections,
       (SELECT count(DISTINCT id) FROM late l WHERE l.competition = r.competition) AS matches
FROM runs r"""

RESCHEDULED_THEN_CANCELLED_SQL = _REPORTS_SQL.format(condition="m.status IS NOT NULL") + """,
ended AS (
    SELECT s.competition, s.id, min(s.ts) AS cancelled_at FROM seen s
    WHERE s.m.status = 'CANCELLED' AND NOT EXISTS (
        SELECT 1 FROM seen o WHERE o.competition = s.competition AND o.id = s.id AND o.ts > s.ts AND o.m.status <> 'CANCELLED')
    GROUP BY ALL
),
read AS (
    SELECT competition, id, ts, try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') AS k FROM seen
    WHERE try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
),
moves AS (SELECT *, lag(k) OVER (PARTITION BY competition, id ORDER BY ts) AS p FROM read)
SELECT m.competition, m.id AS match_id, max(m.ts) AS moved_at, e.cancelled_at
FROM moves m JOIN ended e ON e.competition = m.competition AND e.id = m.id
WHERE m.p <> m.k AND m.ts < e.cancelled_at GROUP BY ALL"""
