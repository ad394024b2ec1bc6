"""The command line runs batch jobs and the clean job in the current session."""

import pytest

from eventide.__main__ import main
from eventide.config import run_folder
from eventide.plans import batch, streams
from eventide.sources import events, log
from eventide.streaming import jobs


def test_run_writes_the_job_result(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = f"{run_folder(spark, 'test_cli')}/top"
    main(["run", "top_cart_products", folder, out])
    written = spark.read.parquet(out)
    direct = batch.top_cart_products(spark, folder)
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0


def test_clean_writes_both_sides(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.001"
    out = run_folder(spark, "test_cli")
    main(["clean", folder, f"{out}/valid", f"{out}/dead"])
    assert "valid events:" in capsys.readouterr().out
    assert spark.read.parquet(f"{out}/valid").count() == batch.clean_events(spark, folder).count()


def test_unknown_job_is_refused(spark, data_dir):
    with pytest.raises(SystemExit):
        main(["run", "REPLAY_AS_OF", f"{data_dir}/sf0.001", "/nonexistent/out"])


def test_publish_sends_every_clean_event(spark, data_dir, monkeypatch):
    sent = []
    monkeypatch.setattr(log, "write_log", lambda records, brokers, topic: sent.append((records.count(), brokers, topic)))
    main(["publish", f"{data_dir}/sf0.001", "--brokers", "broker:9092"])
    assert sent == [(batch.clean_events(spark, f"{data_dir}/sf0.001").count(), "broker:9092", "shop.events.clean")]


def test_settle_fills_the_events_table(spark, data_dir, capsys):
    run = run_folder(spark, "test_cli")
    clean = batch.clean_events(spark, f"{data_dir}/sf0.001")
    events.store_events(clean, f"{run}/events")
    main(["settle", f"{data_dir}/sf0.001", f"{run}/events", f"{run}/quarantine"])
    assert "readmitted" in capsys.readouterr().out
    assert events.read_events(spark, f"{run}/events").count() > clean.count()


def test_live_metrics_resume_where_a_consumer_stopped(spark, data_dir, monkeypatch):
    asked, started = [], []
    monkeypatch.setattr(log, "read_log", lambda _, brokers, topic, start: asked.append((brokers, topic, start)))
    monkeypatch.setattr(jobs, "start_live_metrics", lambda *args, **options: started.append((args[1:], options)))
    monkeypatch.setattr(type(spark.streams), "awaitAnyTermination", lambda self: None)
    monkeypatch.setenv("RESULTS_PASSWORD", "made-up-for-this-test")
    main(["live-metrics", "--brokers", "b:1", "--resume-from", f"{data_dir}/sf0.001", "--partitions", "7", "--results", "jdbc:postgresql://db/shop",
          "--user", "shop", "--dead-letters", "/rejected", "--checkpoint", "/state"])
    assert asked[0][:2] == ("b:1", "shop.events.raw") and '"6": -2' in asked[0][2]
    assert started == [(("jdbc:postgresql://db/shop", "/rejected", "/state"), {"properties": {"user": "shop", "password": "made-up-for-this-test"}})]


@pytest.mark.parametrize(("job", "written"), [("archive", "."), ("clean", "valid"), ("dwell", "page_dwell/parts")])
def test_streaming_jobs_start_from_the_command_line(spark, data_dir, monkeypatch, job, written):
    run = run_folder(spark, "test_cli")
    monkeypatch.setattr(log, "read_log", lambda *_: streams.log_stream(spark, f"{data_dir}/sf0.001"))

    def finish(manager):
        for query in manager.active:
            query.processAllAvailable()
            query.stop()

    monkeypatch.setattr(type(spark.streams), "awaitAnyTermination", finish)
    main(["stream", job, f"{run}/out", "--brokers", "b:1", "--checkpoint", f"{run}/state"])
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{run}/out/{written}").count() > 700
