"""Streams over a log that is stored as a folder of files."""

import pytest

from eventide.plans import batch, streams


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    log = spark.read.parquet(f"{data_dir}/sf0.001/raw_events.parquet")
    log.repartitionByRange(4, "timestamp").write.parquet(f"{out}/raw_events.parquet")
    return out


def rows(df):
    return sorted(df.collect(), key=str)


def test_every_record_is_archived(spark, folder):
    assert streams.raw_archive_write(spark, folder).count() == batch.decode_envelope(spark, folder).count() > 1000


def test_complete_counts_equal_the_batch_job(spark, folder):
    stream = streams.event_type_counts_complete(spark, folder)
    assert rows(stream) == rows(batch.event_type_counts(spark, folder).select(stream.columns))


@pytest.mark.parametrize("name", ["quality_report", "ingest_health"])
def test_reports_equal_the_batch_job(spark, folder, name):
    stream = getattr(streams, f"{name}_stream")(spark, folder)
    plain = getattr(batch, name)(spark, folder).select(stream.columns)
    keys = stream.columns[:3]
    assert rows(stream.select(keys)) == rows(plain.select(keys))


@pytest.mark.parametrize(
    "name",
    ["event_type_counts_stream", "event_type_counts_append", "clean_events_stream", "product_activity_stream", "category_prices_stream",
     "search_outcomes_stream", "sessionize_stream", "top_cart_products_stream", "trending_terms_stream"],
)
def test_streams_read_all_files(spark, folder, name):
    assert getattr(streams, name)(spark, folder).count() > 0
