"""Reports on match histories read and shuffle the feed once, and only the fields they compare."""

from __future__ import annotations

import re

import pytest

from matchlake.jobs import feed
from matchlake.ml.outcome import training_frame
from matchlake.operators.latest import latest_match_state
from matchlake.operators.results import result_columns
from matchlake.plans.clean import clean_envelopes
from matchlake.sources.tables import read_payloads


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job, tables", [
    
    (feed.rescheduled_then_cancelled, 2)])
def test_histories_read_each_table_once(spark, sf_small, job, tables):
    assert plan(job(spark, sf_small)).count("Relation [") == tables


def test_outcome_model_keeps_the_state_of_matches(spark, sf_small):
    env = read_payloads(spark, sf_small)
    training_frame(env)
    state = result_columns(latest_match_state(env))
    assert state.storageLevel.useMemory
    state.unpersist()


def test_latest_state_reads_whole_elements_of_few_snapshots(spark, sf_small):
    assert "Join LeftSemi" in plan(latest_match_state(read_payloads(spark, sf_small)))


def test_positions_before_matches_compute_standings_once(spark, sf_small):
    assert plan(feed.pre_match_positions(spark, sf_small)).count("RepartitionByExpression") == 1


def test_cleaning_spreads_envelopes_before_exploding_them(spark, sf_small):
    lines = plan(clean_envelopes(read_payloads(spark, sf_small))[0]).splitlines()
    at = {word: next(i for i, line in enumerate(lines) if word in line) for word in ("RebalancePartitions", "Generate explode")}
    assert at["RebalancePartitions"] > at["Generate explode"]
