"""Reports around kick-off: positions before a match, overdue results, progress by week, title odds."""

from __future__ import annotations

import sys
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import ingest_ts, match_count
from matchlake.operators.history import STANDINGS_AS_OF_EACH_SNAPSHOT_SQL, standings_as_of_each_snapshot
from matchlake.operators.latest import FEED_SQL_CTE, latest_match_state
from matchlake.operators.league import team_sides
from matchlake.operators.results import result_columns, results
from matchlake.schemas import AWAY_TEAM, DRAW, FINISHED, HOME_TEAM

# Season ends are simulated inside executors, which then need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPEN_STATUSES = ["SCHEDULED", "TIMED", "POSTPONED", "IN_PLAY", "PAUSED", "SUSPENDED"]
SETTLED_STATUSES = [FINISHED, "AWARDED", "CANCELLED", "POSTPONED"]


def pre_match_positions(envelopes: DataFrame) -> DataFrame:
    """Each finished match with both teams' positions in the last snapshot before kick-off.

    The last snapshot comes from one ordered pass over a competition's snapshots and
    kick-offs, a row each; standings are then computed for the snapshots found only.
    """
    played = results(envelopes).where("kickoff IS NOT NULL").select(
        "competition", "match_id", "kickoff", "home_team_id", "away_team_id", "winner")
    taken = (envelopes.where(match_count() > 0).select("competition", ingest_ts("ingested_at").alias("at")).distinct()
             .withColumn("snapshot", F.col("at")))
    # of a kick-off and a snapshot at the same instant the kick-off comes first
    order = Window.partitionBy("competition").orderBy("at", F.col("snapshot").isNotNull())
    placed = (played.withColumn("at", F.col("kickoff")).unionByName(taken, allowMissingColumns=True)
              .withColumn("snapshot_at", F.last("snapshot", ignorenulls=True).over(order))
              .where("match_id IS NOT NULL"))
    wanted = placed.select("competition", F.col("snapshot_at").alias("ts")).distinct()
    tables = standings_as_of_each_snapshot(
        envelopes.withColumn("ts", ingest_ts("ingested_at")).join(F.broadcast(wanted), ["competition", "ts"], "left_semi"))
    # a snapshot's table is one row, so both teams are looked up with one join
    tables = (tables.groupBy("competition", F.col("ingested_at").alias("snapshot_at"))
              .agg(F.map_from_entries(F.collect_list(F.struct("team_id", "position"))).alias("positions")))
    placed = placed.join(tables, ["competition", "snapshot_at"], "left").select("*", *[
        F.try_element_at("positions", F.col(f"{side}_team_id")).alias(f"{side}_position") for side in ("home", "away")])
    return placed.select("competition", "match_id", "kickoff", "snapshot_at", "home_position", "away_position", "winner")


def overdue_results(envelopes: DataFrame, hours: int = 24) -> DataFrame:
    """Matches without a final status more than ``hours`` after kick-off, as of their competition's last snapshot."""
    as_of = (envelopes.where(match_count() > 0).groupBy("competition")
             .agg(F.max(ingest_ts("ingested_at")).alias("as_of")))
    late = F.col("kickoff") < F.col("as_of") - F.make_dt_interval(hours=F.lit(hours))
    return (result_columns(latest_match_state(envelopes)).join(as_of, "competition")
            .where(late & ~F.coalesce(F.col("status").isin(SETTLED_STATUSES), F.lit(False)))
            .select("competition", "match_id", "status", "kickoff", F.col("ts").alias("last_seen"), "as_of"))


def team_points_progression(res: DataFrame) -> DataFrame:
    """Points of each team per kick-off week (from Monday, UTC) and in total up to it."""
    weekly = (team_sides(res.where("kickoff IS NOT NULL"), ["competition", "kickoff"]).where("team_id IS NOT NULL")
              .groupBy("competition", "team_id", F.to_date(F.date_trunc("week", "kickoff")).alias("week_start"))
              .agg(F.count("*").alias("played"), F.sum("points").cast("bigint").alias("points")))
    so_far = Window.partitionBy("competition", "team_id").orderBy("week_start")
    return weekly.withColumn("total_points", F.sum("points").over(so_far))


def _season_ends(matches: pd.DataFrame, seasons: int) -> pd.DataFrame:
    """Points, open fixtures, expected points and title odds of one competition's teams."""
    competition = matches["competition"].iloc[0]
    won = matches["winner"].where(matches["status"] == FINISHED)
    shares = np.array([(won == w).sum() for w in (HOME_TEAM, DRAW, AWAY_TEAM)], dtype=float)
    shares /= shares.sum()
    teams, place = np.unique(matches[["home_team_id", "away_team_id"]].to_numpy(dtype=np.int64), return_inverse=True)
    home, away = place.reshape(-1, 2).T
    points, left, expected = (np.zeros(len(teams)) for _ in range(3))
    np.add.at(points, home, 3 * (won == HOME_TEAM) + (won == DRAW))
    np.add.at(points, away, 3 * (won == AWAY_TEAM) + (won == DRAW))
    still = (matches["status"] != FINISHED).to_numpy()
    for side, win in ((home[still], 0), (away[still], 2)):
        np.add.at(left, side, 1)
        np.add.at(expected, side, 3 * shares[win] + shares[1])
    draw = np.random.default_rng(crc32(competition.encode()))
    ends = np.repeat(points[:, None], seasons, axis=1)
    for h, a in zip(home[still], away[still]):
        result = draw.choice(3, seasons, p=shares)
        ends[h] += np.array([3, 1, 0])[result]
        ends[a] += np.array([0, 1, 3])[result]
    odds = (ends == ends.max(axis=0)).mean(axis=1)
    return pd.DataFrame({"competition": competition, "team_id": teams, "points": points.astype(np.int64),
                         "open_fixtures": left.astype(np.int64), "expected_points": points + expected, "title_odds": odds})


def title_odds(envelopes: DataFrame, at: str = "2026-02-01T00:00:00", seasons: int = 40_000) -> DataFrame:
    """Each team's chance that no other ends with more points, from what was known at an instant (UTC).

    Every open fixture ends with a home win, draw or away win at the shares of its
    competition's results so far.  The odds are counted over ``seasons`` simulated
    season ends, which puts their standard error under 0.003; the rest is exact.
    Competitions run in parallel, each from one row per match.
    """
    known = envelopes.where(ingest_ts("ingested_at") <= F.lit(at).cast("timestamp"))
    matches = (result_columns(latest_match_state(known))
               .where(F.col("home_team_id") != F.col("away_team_id"))
               .where(F.col("status").isin([FINISHED, *OPEN_STATUSES]))
               .select("competition", "status", "winner", "home_team_id", "away_team_id"))
    started = (matches.where((F.col("status") == FINISHED) & F.col("winner").isin(HOME_TEAM, DRAW, AWAY_TEAM))
               .select("competition").distinct())
    return (matches.join(started, "competition", "left_semi").groupBy("competition")
            .applyInPandas(lambda m: _season_ends(m, seasons),
                           "competition string, team_id bigint, points bigint, open_fixtures bigint,"
                           " expected_points double, title_odds double"))


# --- SQL statements over a table named match_payloads ----------------------------------

OVERDUE_RESULTS_SQL = FEED_SQL_CTE + """,
ends AS (
    SELECT competition, max(CAST(ingested_at AS TIMESTAMP)) AS as_of FROM match_payloads
    WHERE len(data.matches) > 0 GROUP BY competition
)
SELECT l.competition, l.id AS match_id, m.status AS status,
       try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') AS kickoff, ts AS last_seen, as_of
FROM latest l JOIN ends e ON e.competition = l.competition
WHERE try_strptime(m.utcDate, '%Y-%m-%dT%H:%M:%SZ') < as_of - INTERVAL 24 HOUR
  AND coalesce(m.status, '') NOT IN ('FINISHED', 'AWARDED', 'CANCELLED', 'POSTPONED')"""

TEAM_POINTS_PROGRESSION_SQL = FEED_SQL_CTE + """,
sides AS (
    SELECT competition, home_team_id AS team_id, kickoff, CASE winner WHEN 'HOME_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS p
    FROM results
    UNION ALL
    SELECT competition, away_team_id, kickoff, CASE winner WHEN 'AWAY_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END FROM results
),
weekly AS (
    SELECT competition, team_id, CAST(date_trunc('week', kickoff) AS DATE) AS week_start, count(*) AS played,
           CAST(sum(p) AS BIGINT) AS points
    FROM sides WHERE kickoff IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(points) OVER (PARTITION BY competition, team_id ORDER BY week_start) AS BIGINT) AS total_points FROM weekly"""

PRE_MATCH_POSITIONS_SQL = FEED_SQL_CTE + f""",
tables AS ({STANDINGS_AS_OF_EACH_SNAPSHOT_SQL}),
snaps AS (SELECT DISTINCT competition, CAST(ingested_at AS TIMESTAMP) AS taken FROM match_payloads WHERE len(data.matches) > 0),
placed AS (
    SELECT r.competition, r.match_id, r.kickoff, r.home_team_id, r.away_team_id, r.winner,
           (SELECT max(taken) FROM snaps s WHERE s.competition = r.competition AND s.taken < r.kickoff) AS snapshot_at
    FROM results r WHERE r.kickoff IS NOT NULL
)
SELECT p.competition, p.match_id, p.kickoff, p.snapshot_at, h.position AS home_position, a.position AS away_position, p.winner
FROM placed p
LEFT JOIN tables h ON h.competition = p.competition AND h.ingested_at = p.snapshot_at AND h.team_id = p.home_team_id
LEFT JOIN tables a ON a.competition = p.competition AND a.ingested_at = p.snapshot_at AND a.team_id = p.away_team_id"""
