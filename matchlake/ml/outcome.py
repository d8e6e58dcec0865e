"""Match outcome model: predict home win, draw or away win from prior form and ratings.

Features of a match are known before kick-off only:

* both teams' Elo ratings before the match (``operators.ratings``),
* both teams' form: mean points and mean goal difference over their previous
  ``FORM_WINDOW`` results at either venue (a window ending one row before the
  match, so the result itself never leaks into its features).

A multinomial logistic regression (Spark ML) is trained on the earlier results
and checked on the later ones (a split in time, not at random).  Upcoming
fixtures (current status SCHEDULED or TIMED) are scored with the teams'
current ratings and form.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.latest import latest_match_state
from matchlake.operators.ratings import START, elo_replay, ratings_before, team_ratings
from matchlake.operators.results import result_columns
from matchlake.schemas import AWAY_TEAM, DRAW, FINISHED, HOME_TEAM

FORM_WINDOW = 5
FEATURES = ["home_rating", "away_rating", "rating_diff", "home_form_pts", "away_form_pts",
            "home_form_gd", "away_form_gd"]
LABELS = [HOME_TEAM, DRAW, AWAY_TEAM]
UPCOMING = ["SCHEDULED", "TIMED"]


def _team_rows(replayed: DataFrame, res: DataFrame) -> DataFrame:
    """One row per rated result and side: points and goal difference of that side."""
    scored = replayed.join(res.select("competition", "match_id", "home_score", "away_score",
                                      "winner"), ["competition", "match_id"])
    w = F.col("winner")
    hs, as_ = F.coalesce("home_score", F.lit(0)), F.coalesce("away_score", F.lit(0))
    return scored.select("competition", "match_id", "kickoff", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"),
                 F.when(w == HOME_TEAM, 3).when(w == DRAW, 1).otherwise(0).alias("pts"),
                 (hs - as_).alias("gd")),
        F.struct(F.col("away_team_id").alias("team_id"),
                 F.when(w == AWAY_TEAM, 3).when(w == DRAW, 1).otherwise(0).alias("pts"),
                 (as_ - hs).alias("gd")))))


def _form(team_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(form before each match, current form) per team, over the previous results."""
    order = Window.partitionBy("competition", "team_id").orderBy("kickoff", "match_id")
    prior = order.rowsBetween(-FORM_WINDOW, -1)
    before = team_rows.select(
        "competition", "match_id", "team_id",
        F.coalesce(F.avg("pts").over(prior), F.lit(0.0)).alias("form_pts"),
        F.coalesce(F.avg("gd").over(prior), F.lit(0.0)).alias("form_gd"))
    latest_first = Window.partitionBy("competition", "team_id").orderBy(
        F.col("kickoff").desc(), F.col("match_id").desc())
    current = (team_rows.withColumn("rn", F.row_number().over(latest_first))
               .where(F.col("rn") <= FORM_WINDOW)
               .groupBy("competition", "team_id")
               .agg(F.avg("pts").alias("form_pts"), F.avg("gd").alias("form_gd")))
    return before, current


def _side(df: DataFrame, side: str) -> DataFrame:
    """Prefix a per-team frame's values with ``side`` (home or away) for joining."""
    keys = [k for k in ("competition", "match_id") if k in df.columns]
    values = [c for c in df.columns if c not in (*keys, "team_id")]
    return df.select(*keys, F.col("team_id").alias(f"{side}_team_id"),
                     *[F.col(c).alias(f"{side}_{c}") for c in values])


def training_frame(envelopes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(labelled features of rated results, current team ratings, current team form)."""
    # one row a match; kept, because results, features and fixtures all start from it
    state = result_columns(latest_match_state(envelopes)).persist()
    res = state.where(F.col("status") == FINISHED)
    replayed = elo_replay(res).persist()
    rows = _team_rows(replayed, res)
    before, current = _form(rows)
    rb = ratings_before(replayed)
    feats = (replayed.select("competition", "match_id", "kickoff", "home_team_id", "away_team_id")
             .join(_side(rb, "home"), ["competition", "match_id", "home_team_id"])
             .join(_side(rb, "away"), ["competition", "match_id", "away_team_id"])
             .join(_side(before, "home"), ["competition", "match_id", "home_team_id"])
             .join(_side(before, "away"), ["competition", "match_id", "away_team_id"])
             .join(res.select("competition", "match_id", "winner"), ["competition", "match_id"]))
    labelled = feats.select(
        "competition", "match_id", "kickoff", "home_team_id", "away_team_id",
        F.col("home_rating"), F.col("away_rating"),
        (F.col("home_rating") - F.col("away_rating")).alias("rating_diff"),
        F.col("home_form_pts"), F.col("away_form_pts"), F.col("home_form_gd"),
        F.col("away_form_gd"),
        F.when(F.col("winner") == HOME_TEAM, 0.0).when(F.col("winner") == DRAW, 1.0)
        .otherwise(2.0).alias("label"))
    return labelled, team_ratings(replayed), current


def fit(train: DataFrame) -> PipelineModel:
    """Standardised multinomial logistic regression on the match features."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=50, regParam=0.01,
                           standardization=True)])
    return pipeline.fit(train)


def split_in_time(labelled: DataFrame, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Earlier results train, later ones test (cut at a kick-off quantile)."""
    cut = labelled.agg(F.percentile_approx(F.col("kickoff").cast("long"), train_share)).first()[0]
    if cut is None:
        return labelled, labelled.limit(0)
    seconds = F.col("kickoff").cast("long")
    return labelled.where(seconds <= F.lit(cut)), labelled.where(seconds > F.lit(cut))


def held_out_accuracy(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Accuracy on held-out results next to the always-home-win baseline."""
    scored = model.transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == 0.0).cast("double")).alias("home_win_rate"))


def upcoming_features(envelopes: DataFrame, ratings: DataFrame, form: DataFrame) -> DataFrame:
    """Features of fixtures not yet played, from current ratings and form."""
    state = result_columns(latest_match_state(envelopes))
    fixtures = state.where(F.col("status").isin(UPCOMING) & F.col("home_team_id").isNotNull()
                           & F.col("away_team_id").isNotNull())
    r = ratings.select("competition", "team_id", "rating")
    out = (fixtures.select("competition", "match_id", "kickoff", "home_team_id", "away_team_id")
           .join(_side(r, "home"), ["competition", "home_team_id"], "left")
           .join(_side(r, "away"), ["competition", "away_team_id"], "left")
           .join(_side(form, "home"), ["competition", "home_team_id"], "left")
           .join(_side(form, "away"), ["competition", "away_team_id"], "left"))
    return out.select(
        "competition", "match_id", "kickoff", "home_team_id", "away_team_id",
        F.coalesce("home_rating", F.lit(START)).alias("home_rating"),
        F.coalesce("away_rating", F.lit(START)).alias("away_rating"),
        (F.coalesce("home_rating", F.lit(START)) - F.coalesce("away_rating", F.lit(START)))
        .alias("rating_diff"),
        F.coalesce("home_form_pts", F.lit(0.0)).alias("home_form_pts"),
        F.coalesce("away_form_pts", F.lit(0.0)).alias("away_form_pts"),
        F.coalesce("home_form_gd", F.lit(0.0)).alias("home_form_gd"),
        F.coalesce("away_form_gd", F.lit(0.0)).alias("away_form_gd"))


def score_fixtures(model: PipelineModel, fixtures: DataFrame) -> DataFrame:
    """Win/draw/loss probabilities and the predicted winner of each fixture."""
    scored = model.transform(fixtures)
    p = vector_to_array("probability")
    return scored.select(
        "competition", "match_id", "kickoff", "home_team_id", "away_team_id",
        p[0].alias("p_home"), p[1].alias("p_draw"), p[2].alias("p_away"),
        F.element_at(F.array(*[F.lit(x) for x in LABELS]),
                     F.col("prediction").cast("int") + 1).alias("predicted"))


def outcome_predictions(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train on past results; return (upcoming fixture predictions, held-out accuracy)."""
    labelled, ratings, form = training_frame(envelopes)
    train, test = split_in_time(labelled)
    model = fit(train)
    return (score_fixtures(model, upcoming_features(envelopes, ratings, form)),
            held_out_accuracy(model, test))
