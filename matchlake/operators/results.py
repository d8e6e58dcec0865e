"""Reports over the current state of every match in the feed.

Each report starts from ``latest_results`` (or ``latest_match_state``): per
(competition, id) the newest version of the match, kept when its status is
exactly FINISHED.  That state is one row per match, tiny next to the snapshots
it is reduced from, so the reports below are cheap aggregates over it.  The
``*_SQL`` constants state each report in SQL over a table named
``match_payloads``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import kickoff_ts, side_letter
from matchlake.operators.latest import FEED_SQL_CTE, latest_match_state, latest_results
from matchlake.operators.league import league_table, team_sides, winner_points
from matchlake.schemas import AWAY_TEAM, DRAW, FINISHED, HOME_TEAM


def result_columns(latest: DataFrame) -> DataFrame:
    """Flatten a latest-state frame into named result columns."""
    return latest.select(
        "competition", F.col("id").alias("match_id"), "ts",
        F.col("m.utcDate").alias("utc_date"), kickoff_ts("m.utcDate").alias("kickoff"),
        F.col("m.status").alias("status"), F.col("m.matchday").alias("matchday"),
        F.col("m.homeTeam.id").alias("home_team_id"),
        F.col("m.homeTeam.name").alias("home_team_name"),
        F.col("m.awayTeam.id").alias("away_team_id"),
        F.col("m.awayTeam.name").alias("away_team_name"),
        F.col("m.score.fullTime.home").alias("home_score"),
        F.col("m.score.fullTime.away").alias("away_score"),
        F.col("m.score.halfTime.home").alias("home_score_ht"),
        F.col("m.score.halfTime.away").alias("away_score_ht"),
        F.col("m.score.winner").alias("winner"))


def results(envelopes: DataFrame) -> DataFrame:
    """Current finished results of every competition, as flat columns."""
    return result_columns(latest_results(envelopes))


def _sign(home: Column, away: Column) -> Column:
    return F.when(home > away, "H").when(home == away, "D").when(home < away, "A")


def league_table_by_competition(res: DataFrame) -> DataFrame:
    """The ranked league table of each competition from its current results."""
    home, away = winner_points(F.col("winner"))
    scored = res.select("*", home.alias("home_points"), away.alias("away_points"))
    return (league_table(scored, ["competition"])
            .select("competition", "team_id", "team_name", "total_matches", "total_points",
                    "goal_difference", "league_position"))


def home_advantage(res: DataFrame) -> DataFrame:
    w = F.col("winner")
    return (res.groupBy("competition")
            .agg(F.count(F.lit(1)).alias("results"),
                 F.count_if(w == HOME_TEAM).alias("home_wins"),
                 F.count_if(w == DRAW).alias("draws"),
                 F.count_if(w == AWAY_TEAM).alias("away_wins"))
            .withColumn("home_win_share",
                        (F.col("home_wins") / F.col("results")).cast("double")))


def scoreline_distribution(res: DataFrame) -> DataFrame:
    return (res.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
            .groupBy("competition", "home_score", "away_score")
            .agg(F.count(F.lit(1)).alias("matches")))


def _all_scores(res: DataFrame) -> DataFrame:
    return res.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                     & F.col("home_score_ht").isNotNull() & F.col("away_score_ht").isNotNull())


def halftime_fulltime_matrix(res: DataFrame) -> DataFrame:
    return (_all_scores(res)
            .groupBy("competition",
                     _sign(F.col("home_score_ht"), F.col("away_score_ht")).alias("ht_result"),
                     _sign(F.col("home_score"), F.col("away_score")).alias("ft_result"))
            .agg(F.count(F.lit(1)).alias("matches")))


def comebacks(res: DataFrame) -> DataFrame:
    """Finished matches whose half-time leader did not win; scores decide, not winner."""
    ht, ft = _sign(F.col("home_score_ht"), F.col("away_score_ht")), \
        _sign(F.col("home_score"), F.col("away_score"))
    outcome = (F.when(ft == "D", "draw")
               .when(((ht == "H") & (ft == "A")) | ((ht == "A") & (ft == "H")), "reversal"))
    return (_all_scores(res)
            .where((ht != "D") & (ht != ft))
            .select("competition", "match_id", "home_score_ht", "away_score_ht", "home_score",
                    "away_score", outcome.alias("outcome")))


def matchday_summary(envelopes: DataFrame) -> DataFrame:
    """Per competition and matchday: current matches, finished, scored and goals."""
    cur = result_columns(latest_match_state(envelopes)).where(F.col("matchday").isNotNull())
    finished = F.col("status") == FINISHED
    scored = finished & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    return (cur.groupBy("competition", "matchday")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(finished).alias("finished"),
                 F.count_if(scored).alias("scored"),
                 F.coalesce(F.sum(F.when(scored, F.col("home_score") + F.col("away_score"))),
                            F.lit(0)).cast("bigint").alias("goals"))
            .withColumn("avg_goals", F.when(F.col("scored") > 0,
                                            F.col("goals") / F.col("scored")).cast("double")))


def monthly_goals(res: DataFrame) -> DataFrame:
    ok = res.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                   & F.col("kickoff").isNotNull())
    return (ok.groupBy("competition", F.year("kickoff").alias("year"),
                       F.month("kickoff").alias("month"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.sum(F.col("home_score") + F.col("away_score")).cast("bigint").alias("goals"))
            .withColumn("avg_goals", (F.col("goals") / F.col("matches")).cast("double")))


def head_to_head(res: DataFrame) -> DataFrame:
    """Per competition and unordered team pair: meetings, wins of each, draws, goals."""
    h, a = F.col("home_team_id"), F.col("away_team_id")
    team_a, team_b = F.least(h, a), F.greatest(h, a)
    w = F.col("winner")
    winner_id = F.when(w == HOME_TEAM, h).when(w == AWAY_TEAM, a)
    hs, as_ = F.coalesce(F.col("home_score"), F.lit(0)), F.coalesce(F.col("away_score"), F.lit(0))
    pairs = res.where(h.isNotNull() & a.isNotNull()).select(
        "competition", team_a.alias("team_a"), team_b.alias("team_b"),
        (winner_id == team_a).alias("a_win"), (winner_id == team_b).alias("b_win"),
        (w == DRAW).alias("draw"),
        F.when(h == team_a, hs).otherwise(as_).alias("a_goal"),
        F.when(h == team_b, hs).otherwise(as_).alias("b_goal"))
    return (pairs.groupBy("competition", "team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("a_win")).alias("a_wins"),
                 F.count_if(F.col("b_win")).alias("b_wins"),
                 F.count_if(F.col("draw")).alias("draws"),
                 F.sum("a_goal").cast("bigint").alias("a_goals"),
                 F.sum("b_goal").cast("bigint").alias("b_goals")))


def team_form(res: DataFrame, last: int = 5) -> DataFrame:
    """Each team's last ``last`` results as letters, most recent first.

    A team on both sides of a match has two letters for it, the home side's first.

    The per-team top-k is a ranking window with a limit, which Spark applies
    partially before the shuffle, so at most ``last`` rows per team move.
    """
    ok = res.where(F.col("kickoff").isNotNull())
    sides = ok.select("competition", "match_id", "kickoff", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"),
                 F.lit(0).alias("side"), side_letter(F.col("winner"), F.lit(True)).alias("letter")),
        F.struct(F.col("away_team_id").alias("team_id"),
                 F.lit(1).alias("side"), side_letter(F.col("winner"), F.lit(False)).alias("letter")))))
    sides = sides.where(F.col("team_id").isNotNull())
    w = Window.partitionBy("competition", "team_id").orderBy(F.col("kickoff").desc(),
                                                              F.col("match_id").desc(), "side")
    recent = sides.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= last)
    return (recent.groupBy("competition", "team_id")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rn", "letter"))),
                                          lambda s: s.getField("letter")), "").alias("form"))
            .withColumn("n", F.length("form").cast("int")))


def winner_score_conflicts(res: DataFrame) -> DataFrame:
    hs, as_ = F.col("home_score"), F.col("away_score")
    expected = F.when(hs > as_, HOME_TEAM).when(hs < as_, AWAY_TEAM).when(hs == as_, DRAW)
    return (res.select("competition", "match_id", "home_score", "away_score", "winner",
                       expected.alias("expected"))
            .where(~F.col("winner").eqNullSafe(F.col("expected"))))


def goal_quantiles(res: DataFrame, accuracy: int = 10000) -> DataFrame:
    """n, approximate median and 90th percentile of goals per finished match.

    ``percentile_approx`` keeps a bounded sketch per competition (rank error at
    most n / accuracy), merged across partitions, so no competition's values
    are gathered in one place.
    """
    goals = (res.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
             .select("competition", (F.col("home_score") + F.col("away_score")).alias("g")))
    return (goals.groupBy("competition")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("g", 0.5, accuracy).cast("bigint").alias("p50"),
                 F.percentile_approx("g", 0.9, accuracy).cast("bigint").alias("p90")))


def league_table_by_matchday(res: DataFrame) -> DataFrame:
    """Each team's cumulative standing after every matchday of its competition.

    Per-matchday side totals are joined onto a grid of (team, matchday) from
    the team's first matchday to the competition's last, then summed with a
    running window; the grid is teams x matchdays, independent of snapshot
    volume.
    """
    ok = res.where(F.col("matchday").isNotNull() & F.col("home_team_id").isNotNull()
                   & F.col("away_team_id").isNotNull())
    md = F.greatest(F.col("matchday"), F.lit(1)).alias("md")
    sides = team_sides(ok.select("*", md), ["competition", "md"])
    per_day = (sides.groupBy("competition", "team_id", "md")
               .agg(F.count(F.lit(1)).alias("p"), F.sum("points").alias("pts"),
                    F.sum("goals_for").alias("gf"), F.sum("goals_against").alias("ga")))
    last_day = ok.groupBy("competition").agg(F.max("matchday").alias("last_md"))
    first_day = per_day.groupBy("competition", "team_id").agg(F.min("md").alias("first_md"))
    grid = (first_day.join(last_day, "competition")
            .where(F.col("last_md") >= F.col("first_md"))
            .select("competition", "team_id",
                    F.explode(F.sequence("first_md", "last_md")).alias("md")))
    w = (Window.partitionBy("competition", "team_id").orderBy("md")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (grid.join(per_day, ["competition", "team_id", "md"], "left")
           .select("competition", F.col("md").cast("bigint").alias("matchday"), "team_id",
                   F.sum(F.coalesce("p", F.lit(0))).over(w).cast("bigint").alias("played"),
                   F.sum(F.coalesce("pts", F.lit(0))).over(w).cast("bigint").alias("points"),
                   F.sum(F.coalesce("gf", F.lit(0))).over(w).cast("bigint").alias("goals_for"),
                   F.sum(F.coalesce("ga", F.lit(0))).over(w).cast("bigint")
                   .alias("goals_against")))
    rank_w = Window.partitionBy("competition", "matchday").orderBy(
        F.col("points").desc(), (F.col("goals_for") - F.col("goals_against")).desc())
    return cum.withColumn("position", F.rank().over(rank_w).cast("bigint"))


# --- SQL statements of the same reports --------------------------------------------------

_POINTS_SQL = """
scored AS (
    SELECT *,
        CAST(CASE winner WHEN 'HOME_TEAM' THEN 3 WHEN 'DRAW' THEN 1 WHEN 'AWAY_TEAM' THEN 0 END AS BIGINT) AS home_points,
        CAST(CASE winner WHEN 'AWAY_TEAM' THEN 3 WHEN 'DRAW' THEN 1 WHEN 'HOME_TEAM' THEN 0 END AS BIGINT) AS away_points
    FROM results
),
home_side AS (
    SELECT competition, home_team_id AS team_id, home_team_name AS team_name, count(*) AS hm,
           sum(home_points) AS hp, sum(home_score) AS hs, sum(away_score) AS hc
    FROM scored GROUP BY ALL
),
away_side AS (
    SELECT competition, away_team_id AS team_id, count(*) AS am,
           sum(away_points) AS ap, sum(away_score) AS ascored, sum(home_score) AS ac
    FROM scored GROUP BY competition, away_team_id, away_team_name
),
totals AS (
    SELECT h.competition, h.team_id, h.team_name, h.hm + a.am AS total_matches,
           CAST(h.hp + a.ap AS BIGINT) AS total_points,
           CAST((h.hs + a.ascored) - (h.hc + a.ac) AS BIGINT) AS goal_difference
    FROM home_side h JOIN away_side a ON h.competition = a.competition AND h.team_id = a.team_id
)
"""

LEAGUE_TABLE_BY_COMPETITION_SQL = FEED_SQL_CTE + "," + _POINTS_SQL + """
SELECT competition, team_id, team_name, total_matches, total_points, goal_difference,
       CAST(rank() OVER (PARTITION BY competition ORDER BY total_points DESC NULLS LAST,
                         goal_difference DESC NULLS LAST) AS BIGINT) AS league_position
FROM totals"""

HOME_ADVANTAGE_SQL = FEED_SQL_CTE + """
SELECT competition, count(*) AS results, count(*) FILTER (winner = 'HOME_TEAM') AS home_wins,
       count(*) FILTER (winner = 'DRAW') AS draws, count(*) FILTER (winner = 'AWAY_TEAM') AS away_wins,
       CAST(count(*) FILTER (winner = 'HOME_TEAM') AS DOUBLE) / count(*) AS home_win_share
FROM results GROUP BY competition"""

SCORELINE_DISTRIBUTION_SQL = FEED_SQL_CTE + """
SELECT competition, home_score, away_score, count(*) AS matches
FROM results WHERE home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY ALL"""

_SIGN_HT = ("CASE WHEN home_score_ht > away_score_ht THEN 'H' "
            "WHEN home_score_ht = away_score_ht THEN 'D' ELSE 'A' END")
_SIGN_FT = ("CASE WHEN home_score > away_score THEN 'H' "
            "WHEN home_score = away_score THEN 'D' ELSE 'A' END")
_ALL_SCORES = ("home_score IS NOT NULL AND away_score IS NOT NULL AND home_score_ht IS NOT NULL "
               "AND away_score_ht IS NOT NULL")

HALFTIME_FULLTIME_MATRIX_SQL = FEED_SQL_CTE + f"""
SELECT competition, {_SIGN_HT} AS ht_result, {_SIGN_FT} AS ft_result, count(*) AS matches
FROM results WHERE {_ALL_SCORES} GROUP BY ALL"""

COMEBACKS_SQL = FEED_SQL_CTE + f"""
SELECT competition, match_id, home_score_ht, away_score_ht, home_score, away_score,
       CASE WHEN {_SIGN_FT} = 'D' THEN 'draw' ELSE 'reversal' END AS outcome
FROM results WHERE {_ALL_SCORES} AND {_SIGN_HT} <> 'D' AND {_SIGN_HT} <> {_SIGN_FT}"""

MATCHDAY_SUMMARY_SQL = FEED_SQL_CTE + """
SELECT competition, m.matchday AS matchday, count(*) AS matches,
       count(*) FILTER (m.status = 'FINISHED') AS finished,
       count(*) FILTER (m.status = 'FINISHED' AND m.score.fullTime.home IS NOT NULL
                        AND m.score.fullTime.away IS NOT NULL) AS scored,
       CAST(coalesce(sum(m.score.fullTime.home + m.score.fullTime.away)
            FILTER (m.status = 'FINISHED'), 0) AS BIGINT) AS goals,
       CAST(coalesce(sum(m.score.fullTime.home + m.score.fullTime.away)
            FILTER (m.status = 'FINISHED'), 0) AS DOUBLE)
         / nullif(count(*) FILTER (m.status = 'FINISHED' AND m.score.fullTime.home IS NOT NULL
                                   AND m.score.fullTime.away IS NOT NULL), 0) AS avg_goals
FROM latest WHERE m.matchday IS NOT NULL GROUP BY competition, m.matchday"""

MONTHLY_GOALS_SQL = FEED_SQL_CTE + """
SELECT competition, CAST(year(kickoff) AS INTEGER) AS year, CAST(month(kickoff) AS INTEGER) AS month,
       count(*) AS matches, CAST(sum(home_score + away_score) AS BIGINT) AS goals,
       CAST(sum(home_score + away_score) AS DOUBLE) / count(*) AS avg_goals
FROM results WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND kickoff IS NOT NULL
GROUP BY ALL"""

HEAD_TO_HEAD_SQL = FEED_SQL_CTE + """,
pairs AS (
    SELECT competition, least(home_team_id, away_team_id) AS team_a,
           greatest(home_team_id, away_team_id) AS team_b, home_team_id AS h, away_team_id AS a,
           winner, coalesce(home_score, 0) AS hs, coalesce(away_score, 0) AS as_
    FROM results WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
)
SELECT competition, team_a, team_b, count(*) AS matches,
       count(*) FILTER ((winner = 'HOME_TEAM' AND h = team_a) OR (winner = 'AWAY_TEAM' AND a = team_a)) AS a_wins,
       count(*) FILTER ((winner = 'HOME_TEAM' AND h = team_b) OR (winner = 'AWAY_TEAM' AND a = team_b)) AS b_wins,
       count(*) FILTER (winner = 'DRAW') AS draws,
       CAST(sum(CASE WHEN h = team_a THEN hs ELSE as_ END) AS BIGINT) AS a_goals,
       CAST(sum(CASE WHEN h = team_b THEN hs ELSE as_ END) AS BIGINT) AS b_goals
FROM pairs GROUP BY ALL"""

TEAM_FORM_SQL = FEED_SQL_CTE + """,
sides AS (
    SELECT competition, match_id, kickoff, home_team_id AS team_id, 0 AS side,
           CASE winner WHEN 'HOME_TEAM' THEN 'W' WHEN 'AWAY_TEAM' THEN 'L' WHEN 'DRAW' THEN 'D' ELSE '-' END AS letter
    FROM results WHERE kickoff IS NOT NULL
    UNION ALL
    SELECT competition, match_id, kickoff, away_team_id, 1,
           CASE winner WHEN 'AWAY_TEAM' THEN 'W' WHEN 'HOME_TEAM' THEN 'L' WHEN 'DRAW' THEN 'D' ELSE '-' END
    FROM results WHERE kickoff IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY competition, team_id
                                 ORDER BY kickoff DESC, match_id DESC, side) AS rn
    FROM sides WHERE team_id IS NOT NULL
)
SELECT competition, team_id, string_agg(letter, '' ORDER BY rn) AS form, CAST(count(*) AS INTEGER) AS n
FROM ranked WHERE rn <= 5 GROUP BY competition, team_id"""

WINNER_SCORE_CONFLICTS_SQL = FEED_SQL_CTE + """,
expected AS (
    SELECT competition, match_id, home_score, away_score, winner,
           CASE WHEN home_score > away_score THEN 'HOME_TEAM'
                WHEN home_score < away_score THEN 'AWAY_TEAM'
                WHEN home_score = away_score THEN 'DRAW' END AS expected
    FROM results
)
SELECT * FROM expected WHERE winner IS DISTINCT FROM expected"""

LEAGUE_TABLE_BY_MATCHDAY_SQL = FEED_SQL_CTE + """,
ok AS (
    SELECT *, greatest(matchday, 1) AS md FROM results
    WHERE matchday IS NOT NULL AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
),
sides AS (
    SELECT competition, md, home_team_id AS team_id,
           CASE winner WHEN 'HOME_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS pts,
           coalesce(home_score, 0) AS gf, coalesce(away_score, 0) AS ga FROM ok
    UNION ALL
    SELECT competition, md, away_team_id,
           CASE winner WHEN 'AWAY_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END,
           coalesce(away_score, 0), coalesce(home_score, 0) FROM ok
),
last_day AS (SELECT competition, max(matchday) AS last_md FROM ok GROUP BY competition),
teams AS (SELECT competition, team_id, min(md) AS first_md FROM sides GROUP BY ALL),
grid AS (
    SELECT t.competition, t.team_id, unnest(range(t.first_md, l.last_md + 1)) AS md
    FROM teams t JOIN last_day l USING (competition) WHERE l.last_md >= t.first_md
),
cum AS (
    SELECT g.competition, CAST(g.md AS BIGINT) AS matchday, g.team_id,
           CAST(count(s.team_id) AS BIGINT) AS played, CAST(coalesce(sum(s.pts), 0) AS BIGINT) AS points,
           CAST(coalesce(sum(s.gf), 0) AS BIGINT) AS goals_for,
           CAST(coalesce(sum(s.ga), 0) AS BIGINT) AS goals_against
    FROM grid g LEFT JOIN sides s
      ON s.competition = g.competition AND s.team_id = g.team_id AND s.md <= g.md
    GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY competition, matchday
                            ORDER BY points DESC, goals_for - goals_against DESC) AS BIGINT) AS position
FROM cum"""
