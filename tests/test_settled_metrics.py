"""Stored hourly metrics that count late events and readmitted letters once, against one pass over everything."""

import pytest
from pyspark.sql import functions as F

from eventide.config import run_folder
from eventide.operators import ingest, metrics
from eventide.plans import batch, refresh
from eventide.sources import archive, keyed
from eventide.sources.tables import read_dead_letters, spread


def rows(table):
    return {(r.window_start, r.event_type, r.item): (r.n, r.measured, round(r.total, 4)) for r in table.collect()}


@pytest.fixture(scope="module")
def at_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    logged = ingest.clean(batch.whole_log(spark, folder))
    letters = ingest.clean(archive.dead_letters_as_log(read_dead_letters(spark, folder)))
    return logged.unionByName(letters.join(logged, "event_id", "left_anti"))


def test_batches_end_as_one_pass_over_everything(spark, data_dir, at_once):
    settled = refresh.settled_metrics(spark, f"{data_dir}/sf0.001")
    assert settled.columns == ["window_start", "window_end", "event_type", "item", "n", "measured", "total"]
    assert rows(settled) == rows(metrics.item_activity(at_once))
    assert settled.agg(F.sum("n")).first()[0] == at_once.count()


def test_a_batch_that_failed_half_way_counts_once(spark, data_dir, monkeypatch):
    folder, log = run_folder(spark, "test"), batch.whole_log(spark, f"{data_dir}/sf0.001")
    store = keyed.upsert
    monkeypatch.setattr(keyed, "upsert", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.count_once(log, folder, "w", 0)
    monkeypatch.setattr(keyed, "upsert", store)
    once = rows(keyed.read(spark, f"{folder}/activity"))
    for n in (0, 0, 1):  # again, again although it was complete, and as another batch of the same events
        refresh.count_once(log, folder, "w", n)
    assert rows(keyed.read(spark, f"{folder}/activity")) == once
    assert keyed.read(spark, f"{folder}/seen").count() == sum(n for n, *_ in once.values())


def test_a_day_that_lies_in_one_file_is_dealt_to_all_tasks(spark):
    folder = run_folder(spark, "test")
    spark.range(0, 8000, numPartitions=8).write.parquet(folder)
    day = spark.read.parquet(folder).where("id < 1000")
    sizes = [r["count"] for r in spread(day).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) >= 4 and max(sizes) < 500


def test_stored_keys_are_those_of_all_parts(spark):
    folder = run_folder(spark, "test")
    for n in range(3):
        keyed.upsert(spark.range(n * 5, n * 5 + 10), folder, ["id"], "w", n)
    assert {r.id for r in keyed.read_keys(spark, folder).collect()} == set(range(20))
