"""Reports without an exact SQL statement: checked against brute force or bounds."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from matchlake.jobs import feed
from matchlake.operators.latest import latest_results
from matchlake.operators.outlook import title_odds
from matchlake.operators.results import result_columns, team_form
from matchlake.schemas import ENVELOPE
from matchlake.sources.tables import read_payloads


def _python_results(spark, data_dir):
    return result_columns(latest_results(read_payloads(spark, data_dir))).collect()


def test_elo_matches_a_plain_replay(spark, sf_small):
    got = {(r.competition, r.team_id): (r.rating, r.rated)
           for r in feed.team_ratings_iterative(spark, sf_small).collect()}
    by_comp = defaultdict(list)
    for r in _python_results(spark, sf_small):
        if (r.home_team_id is None or r.away_team_id is None or r.kickoff is None
                or r.winner not in ("HOME_TEAM", "AWAY_TEAM", "DRAW")):
            continue
        by_comp[r.competition].append(r)
    want = {}
    for comp, rows in by_comp.items():
        rating, rated = defaultdict(lambda: 1500.0), defaultdict(int)
        for r in sorted(rows, key=lambda r: (r.kickoff, r.match_id)):
            h, a = rating[r.home_team_id], rating[r.away_team_id]
            e = 1 / (1 + 10 ** ((a - h) / 400))
            s = {"HOME_TEAM": 1.0, "DRAW": 0.5, "AWAY_TEAM": 0.0}[r.winner]
            rating[r.home_team_id] = h + 20 * (s - e)
            rating[r.away_team_id] = rating[r.away_team_id] - 20 * (s - e)
            rated[r.home_team_id] += 1
            rated[r.away_team_id] += 1
        for t in rated:
            want[(comp, t)] = (rating[t], rated[t])
    assert set(got) == set(want)
    for k, (r, n) in want.items():
        assert math.isclose(got[k][0], r, rel_tol=1e-9) and got[k][1] == n


def test_goal_quantiles_within_rank_bounds(spark, sf_mid):
    got = {r.competition: r for r in feed.approx_goal_quantiles(spark, sf_mid).collect()}
    goals = defaultdict(list)
    for r in _python_results(spark, sf_mid):
        if r.home_score is not None and r.away_score is not None:
            goals[r.competition].append(r.home_score + r.away_score)
    assert set(got) == set(goals)
    for comp, values in goals.items():
        values.sort()
        n = len(values)
        assert got[comp].n == n
        for q, v in ((0.5, got[comp].p50), (0.9, got[comp].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_matches_estimate_within_five_percent(spark, sf_mid):
    env = read_payloads(spark, sf_mid)
    exact = (env.select("execution_date", F.explode("data.matches").alias("m"))
             .groupBy("execution_date")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("m.id").alias("ids")))
    want = {r.execution_date: (r.rows, r.ids) for r in exact.collect()}
    got = {r.execution_date: r for r in feed.approx_distinct_matches_per_day(spark, sf_mid).collect()}
    assert set(got) == set(want)
    for d, (rows, ids) in want.items():
        assert got[d].exact_rows == rows
        assert abs(got[d].approx_matches - ids) <= 0.05 * ids


def test_outcome_model_scores_fixtures(spark, sf_mid):
    from matchlake.ml.outcome import outcome_predictions
    predictions, accuracy = outcome_predictions(read_payloads(spark, sf_mid))
    rows = predictions.collect()
    for r in rows:
        assert math.isclose(r.p_home + r.p_draw + r.p_away, 1.0, rel_tol=1e-6)
        assert r.predicted in ("HOME_TEAM", "DRAW", "AWAY_TEAM")
    acc = accuracy.first()
    assert acc.matches > 0 and 0.0 <= acc.accuracy <= 1.0
    # Held out in time, the model should do about as well as always picking a home
    # win (the strongest single guess), never much worse.
    assert acc.accuracy >= acc.home_win_rate - 0.05


def _envelope(ingested_at, *matches):
    """An envelope of made-up matches (id, home, away, winner, kick-off), all finished 1-0."""
    return {"ingested_at": ingested_at, "execution_date": "2026-01-01", "source": "matchfeed", "competition": "PL",
            "data": {"matches": [
                {"id": i, "utcDate": k, "status": "FINISHED", "matchday": 1, "stage": "REGULAR_SEASON",
                 "homeTeam": {"id": h, "name": "H", "shortName": "H"}, "awayTeam": {"id": a, "name": "A", "shortName": "A"},
                 "score": {"winner": w, "fullTime": {"home": 1, "away": 0}, "halfTime": {"home": 0, "away": 0}}}
                for i, h, a, w, k in matches]}}


def test_form_of_a_team_on_both_sides(spark):
    made = spark.createDataFrame([_envelope(
        "2026-01-01T06:00:00", (1, 5, 5, "AWAY_TEAM", "2025-08-16T15:00:00Z"), (2, 5, 6, "DRAW", "2025-08-15T15:00:00Z"),
        (3, 5, 5, "HOME_TEAM", "2025-08-14T15:00:00Z"), (4, 5, 6, "HOME_TEAM", "2025"))], ENVELOPE)
    got = {r.team_id: (r.form, r.n) for r in team_form(result_columns(latest_results(made))).collect()}
    assert got == {5: ("LWDWL", 5), 6: ("D", 1)}


def test_title_odds_equal_a_count_of_all_season_ends(spark):
    played = [(1, 1, 2, "HOME_TEAM"), (2, 2, 3, "DRAW"), (3, 3, 1, "AWAY_TEAM"), (4, 2, 1, "HOME_TEAM")]
    made = _envelope("2026-01-01T06:00:00", *[(*m, "2025-08-16T15:00:00Z") for m in played],
                     *[(10 + i, h, a, None, "2026-03-01T15:00:00Z") for i, (h, a) in enumerate([(1, 3), (3, 2), (1, 2), (5, 5)])])
    for m in made["data"]["matches"][4:]:
        m["status"] = "TIMED"
    later = _envelope("2026-02-02T06:00:00", (10, 1, 3, "HOME_TEAM", "2026-03-01T15:00:00Z"))
    got = {r.team_id: r for r in title_odds(spark.createDataFrame([made, later], ENVELOPE)).collect()}
    share = {(3, 0): 0.5, (1, 1): 0.25, (0, 3): 0.25}
    odds, mean = dict.fromkeys((1, 2, 3), 0.0), dict.fromkeys((1, 2, 3), 0.0)
    for ends in product(share, repeat=3):
        points, chance = {1: 6, 2: 4, 3: 1}, 1.0
        for (h, a), end in zip([(1, 3), (3, 2), (1, 2)], ends):
            points[h], points[a], chance = points[h] + end[0], points[a] + end[1], chance * share[end]
        for team, n in points.items():
            mean[team] += chance * n
            odds[team] += chance * (n == max(points.values()))
    assert {t: (r.points, r.open_fixtures) for t, r in got.items()} == {1: (6, 2), 2: (4, 2), 3: (1, 2)}
    for team, r in got.items():
        assert math.isclose(r.expected_points, mean[team]) and abs(r.title_odds - odds[team]) < 0.012
