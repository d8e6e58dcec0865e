"""Physical plans: filters and columns reach the scan, hot paths stay in the JVM."""

from __future__ import annotations

from matchlake.jobs import feed, warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_pushes_key_filter_and_prunes(spark, sf_small):
    p = plan(warehouse.stg_matches(spark, sf_small))
    assert "PushedFilters: [IsNotNull(match_id)]" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_latest_state_combines_before_the_shuffle(spark, sf_small):
    p = plan(feed.league_table_by_competition(spark, sf_small))
    assert "partial_max" in p
    assert "Python" not in p


def test_nested_columns_are_pruned(spark, sf_small):
    p = plan(feed.total_goals(spark, sf_small))
    read = p[p.index("ReadSchema"):].split("\n")[0]
    assert "fullTime" in read and "homeTeam" not in read and "utcDate" not in read
    assert "halfTime" not in read


def test_gate_reads_only_ids(spark, sf_small):
    p = plan(feed.validation_gate(spark, sf_small))
    read = p[p.index("ReadSchema"):].split("\n")[0]
    assert "id:bigint" in read and "utcDate" not in read and "score" not in read


def test_league_table_has_no_python(spark, sf_small):
    for job in (warehouse.dim_teams, feed.team_form, feed.head_to_head, feed.matchday_summary):
        assert "Python" not in plan(job(spark, sf_small))
