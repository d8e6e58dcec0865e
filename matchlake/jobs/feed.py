"""Jobs over the fetched envelopes of the match feed (``match_payloads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions import home_result as home_result_col
from matchlake.functions import kickoff_ts
from matchlake.operators import flatten as fl
from matchlake.operators import corrections, outlook, profile, quality
from matchlake.operators import results as rs
from matchlake.plans import models
from matchlake.session import use_utc
from matchlake.sources.tables import read_all_payloads, read_payloads


def _env(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_payloads(spark, data_dir)


def _flat(spark: SparkSession, data_dir: str, *carry: str,
          fields: tuple[str, ...] = ()) -> DataFrame:
    """Flat element rows: the carried envelope columns plus the named element fields."""
    return fl.explode_fields(_env(spark, data_dir), list(carry), list(fields))


# --- element-level ---------------------------------------------------------------------

def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every envelope as the 18 flat columns."""
    return fl.flatten_matches(_env(spark, data_dir))


def match_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kick-off text of every element parsed to a UTC timestamp (NULL if unparseable)."""
    return _flat(spark, data_dir, fields=("match_id", "match_date")).select(
        "match_id", "match_date", kickoff_ts("match_date").alias("match_timestamp"))


def total_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-time goals of every element."""
    return _flat(spark, data_dir, fields=("match_id", "home_score", "away_score")).select(
        "match_id", "home_score", "away_score",
        (F.col("home_score") + F.col("away_score")).alias("total_goals"))


def home_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home side's result of every element from the winner code."""
    return _flat(spark, data_dir, fields=("match_id", "winner")).select(
        "match_id", "winner", home_result_col().alias("home_result"))


def match_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kick-off timestamp, year and month of every element (partition keys)."""
    ts = kickoff_ts("match_date")
    return _flat(spark, data_dir, fields=("match_id", "match_date")).select(
        "match_id", ts.alias("match_timestamp"), F.year(ts).alias("year"),
        F.month(ts).alias("month"))


def row_and_null_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All elements and those with a NULL match id, in one aggregate."""
    return quality.row_and_null_key_counts(_flat(spark, data_dir, fields=("match_id",)))


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every landed batch (competition, ingested_at)."""
    return quality.gate_batches(_env(spark, data_dir))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements with a match id, each as often as it occurs."""
    flat = _flat(spark, data_dir, "ingested_at", "competition", fields=("match_id", "status"))
    return models.drop_null_keys(flat, "match_id").select(
        "ingested_at", "competition", "match_id", "status")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements whose home team id is NULL (the check passes when empty)."""
    flat = _flat(spark, data_dir, "ingested_at", "competition",
                 fields=("match_id", "home_team_id"))
    return quality.check_not_null(flat, "home_team_id").select(
        "ingested_at", "competition", "match_id")


def select_matches(spark: SparkSession, data_dir: str, competition: str = "PL",
                   date_from: str | None = "2025-12-01",
                   date_to: str | None = "2025-12-31") -> DataFrame:
    """One competition's elements with kick-off between two inclusive dates."""
    selected = fl.select_matches(_env(spark, data_dir), competition, date_from, date_to)
    return (fl.explode_matches(selected, "competition", "ingested_at", "execution_date")
            .select("competition", "ingested_at", "execution_date",
                    F.col("m.id").alias("match_id"), F.col("m.utcDate").alias("utc_date")))


def approx_distinct_matches_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per execution date: exact element count and an HLL++ estimate of distinct ids.

    The sketch (relative standard deviation 1%) is merged across partitions,
    so no date's ids are ever gathered in one place.
    """
    flat = _flat(spark, data_dir, "execution_date", fields=("match_id",))
    return (flat.groupBy("execution_date")
            .agg(F.count(F.lit(1)).alias("exact_rows"),
                 F.approx_count_distinct("match_id", 0.01).cast("bigint")
                 .alias("approx_matches")))


# --- envelope profiles -----------------------------------------------------------------

def payload_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.payload_match_count(_env(spark, data_dir))


def ingest_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.ingest_date_parts(_env(spark, data_dir))


def envelope_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.envelope_profile(_env(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.ingest_lag(_env(spark, data_dir))


def landings_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.landings_per_date(_env(spark, data_dir))


def backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.backfill_dates(_env(spark, data_dir))


# --- reports over the current state of every match ------------------------------------

def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.results(_env(spark, data_dir))


def league_table_by_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.league_table_by_competition(_results(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.home_advantage(_results(spark, data_dir))


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.scoreline_distribution(_results(spark, data_dir))


def halftime_fulltime_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.halftime_fulltime_matrix(_results(spark, data_dir))


def comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.comebacks(_results(spark, data_dir))


def matchday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.matchday_summary(_env(spark, data_dir))


def monthly_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.monthly_goals(_results(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.head_to_head(_results(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.team_form(_results(spark, data_dir))


def winner_score_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.winner_score_conflicts(_results(spark, data_dir))


def approx_goal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.goal_quantiles(_results(spark, data_dir))


def league_table_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.league_table_by_matchday(_results(spark, data_dir))


# --- ratings and the outcome model -------------------------------------------------------

def team_ratings_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo rating of every team per competition after replaying its finished results."""
    from matchlake.operators.ratings import elo_replay, team_ratings
    return team_ratings(elo_replay(_results(spark, data_dir)))


def outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win/draw/loss probabilities of upcoming fixtures from a model trained on past results."""
    from matchlake.ml.outcome import outcome_predictions
    predictions, _ = outcome_predictions(_env(spark, data_dir))
    return predictions


# --- around kick-off, late runs ----------------------------------------------------------

def pre_match_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' league positions as known before each finished match."""
    return outlook.pre_match_positions(_env(spark, data_dir))


def overdue_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches without a final status a day after kick-off."""
    return outlook.overdue_results(_env(spark, data_dir))


def team_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each team per week and so far."""
    return outlook.team_points_progression(rs.results(_env(spark, data_dir)))


def title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's chance of the title as of February 2026."""
    return outlook.title_odds(_env(spark, data_dir))


def late_landing_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results corrected by runs that landed days late, in all leagues."""
    use_utc(spark)
    return corrections.late_landing_corrections(read_all_payloads(spark, data_dir))


def rescheduled_then_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches moved and later cancelled, in all leagues."""
    use_utc(spark)
    return corrections.rescheduled_then_cancelled(read_all_payloads(spark, data_dir))
