"""Work on the log in ranges: late records, and resuming without reading what lies below the start."""

from eventide.operators import ingest, log_order
from eventide.plans import batch


def test_late_events_do_not_depend_on_the_ranges(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    valid, _ = ingest.split_valid(batch.prepared(spark, folder))
    one, many = (sorted(log_order.late_events(valid, ranges=n).collect()) for n in (1, 23))
    assert one == many and one


def test_a_busy_minute_is_cut(spark):
    """Made-up log: 10,000 records within one second."""
    rows = spark.range(10_000).selectExpr(
        "timestamp_micros(id * 100) AS ingest_time", "0 AS partition", "id AS offset", "timestamp_micros(id) AS event_time")
    sizes = [r["count"] for r in log_order.in_ranges(rows, 10).groupBy("log_range").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 3000


def test_resume_pushes_the_positions_into_the_scan(spark, data_dir):
    shown = "spark.sql.maxMetadataStringLength"
    usual = spark.conf.get(shown)
    spark.conf.set(shown, "10000")
    plan = batch.resume_from_committed_offsets(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(shown, usual)
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(offset" in pushed and "Join" not in plan
