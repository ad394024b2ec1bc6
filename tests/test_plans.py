"""Plan shape: each record is parsed once, nothing runs in Python, scans are pruned."""

import pytest

from eventide.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_events", "validate_events", "dead_letter_quarantine", "product_activity"])
def test_one_json_parse_per_record(spark, data_dir, name):
    plan = _plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("name", ["clean_events", "funnel", "page_dwell", "late_events", "audience", "sessionize"])
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_event_time_parsed_once(spark, data_dir):
    plan = _plan(batch.clean_events(spark, f"{data_dir}/sf0.001"))
    assert plan.count("try_to_timestamp") == 1


def test_counts_read_only_needed_columns(spark, data_dir):
    plan = _plan(batch.ingest_health(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<value:binary,partition:int,timestamp:timestamp>" in plan or "key:binary" not in plan


def test_page_dwell_deals_out_events_by_session_once(spark, data_dir):
    dwell = batch.page_dwell(spark, f"{data_dir}/sf0.001")
    dwell.collect()
    ran = _plan(dwell).split("Initial Plan")[0]
    # By event id, by session and hour, and the last event of each hour by session.
    assert ran.count("- Exchange hashpartitioning(") == 3
    assert "Join" not in ran
