"""Command line: batch jobs, the clean job, the dashboard refresh, dead letters, publishing and the streaming jobs.

Examples (with ``spark-submit`` or plain ``python -m eventide``)::

    python -m eventide run top_cart_products /data/shop /data/reports/top_cart
    python -m eventide clean /data/shop /data/clean/events /data/clean/dead_letters
    python -m eventide refresh /data/shop --url jdbc:postgresql://db/shop
    python -m eventide stream-counts --brokers broker:9092 --checkpoint hdfs:///shared/counts
    python -m eventide live-metrics --brokers broker:9092 --results hdfs:///shared/live --dead-letters hdfs:///shared/rejected --checkpoint hdfs:///shared/live-state

Set ``spark.checkpoint.dir`` (``--conf`` or ``spark-defaults.conf``) to a folder
every node can reach.
"""

from __future__ import annotations

import argparse
import os

from eventide.config import CLEAN_TOPIC, RAW_TOPIC, TRIGGER_INTERVAL, builder


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one batch job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("output")

    clean = sub.add_parser("clean", help="write the valid events table and the dead letters")
    clean.add_argument("tables")
    clean.add_argument("valid")
    clean.add_argument("dead_letters")

    refresh = sub.add_parser("refresh", help="refresh every dashboard result table")
    refresh.add_argument("tables")
    refresh.add_argument("--url", help="JDBC URL of a database, or a shared folder (default: a new one below the checkpoint folder)")

    refresh.add_argument("--user", help="user of the database; its password is read from the variable RESULTS_PASSWORD")

    stream = sub.add_parser("stream", help="archive the log, clean it, or keep page dwell current, until stopped")
    stream.add_argument("job", choices=["archive", "clean", "dwell"])
    stream.add_argument("output", help="shared folder for what the job writes")
    stream.add_argument("--brokers", required=True)
    stream.add_argument("--topic", default=RAW_TOPIC)
    stream.add_argument("--starting-offsets", default="latest")
    stream.add_argument("--checkpoint", required=True)

    counts = sub.add_parser("stream-counts", help="the streaming count per minute and event type")
    counts.add_argument("--brokers", required=True)
    counts.add_argument("--topic", default=RAW_TOPIC)
    counts.add_argument("--checkpoint")
    counts.add_argument("--starting-offsets", default="latest")
    counts.add_argument("--fail-on-data-loss", action="store_true")

    settle = sub.add_parser("settle", help="readmit dead letters that are valid now into a stored events table")
    settle.add_argument("tables", help="folder with dead_letters")
    settle.add_argument("events", help="root of the events table")
    settle.add_argument("quarantine", help="where the letters that stay are written")

    erase = sub.add_parser("erase", help="erase accounts from the stored archive, dead letters and clean events")
    erase.add_argument("archive")
    erase.add_argument("dead_letters")
    erase.add_argument("events")
    erase.add_argument("accounts", help="text file with one user id a line")

    publish = sub.add_parser("publish", help="send the clean events to a topic")
    publish.add_argument("tables")
    publish.add_argument("--brokers", required=True)
    publish.add_argument("--topic", default=CLEAN_TOPIC)

    live = sub.add_parser("live-metrics", help="keep product, search and page metrics current until stopped")
    live.add_argument("--brokers", required=True)
    live.add_argument("--topic", default=RAW_TOPIC)
    live.add_argument("--starting-offsets", default="latest", help="latest, earliest or JSON per partition")
    live.add_argument("--resume-from", help="folder with committed_offsets of a stopped consumer; needs --partitions")
    live.add_argument("--partitions", type=int, help="number of partitions of the topic")
    live.add_argument("--results", required=True, help="a shared folder, or the JDBC URL of a database")
    live.add_argument("--user", help="user of the database; its password is read from the variable RESULTS_PASSWORD")
    live.add_argument("--dead-letters", required=True)
    live.add_argument("--checkpoint", required=True)

    args = parser.parse_args(argv)
    spark = builder(f"eventide-{args.command}").getOrCreate()
    login = {"user": args.user, "password": os.environ["RESULTS_PASSWORD"]} if getattr(args, "user", None) else None

    if args.command == "run":
        from eventide.plans import batch

        job = getattr(batch, args.job, None)
        if not callable(job) or args.job.startswith("_") or getattr(job, "__module__", "") != batch.__name__:
            parser.error(f"unknown batch job: {args.job}")
        job(spark, args.tables).write.mode("overwrite").parquet(args.output)
    elif args.command == "clean":
        from eventide.plans import batch

        n_valid, n_dead = batch.run_clean_job(spark, args.tables, args.valid, args.dead_letters)
        print(f"valid events: {n_valid}, dead letters: {n_dead}")
    elif args.command == "refresh":
        from eventide.config import run_folder
        from eventide.plans import refresh as plans_refresh
        from eventide.sources.tables import read_raw_events

        work = run_folder(spark, "dashboard_refresh")
        url = args.url or f"{work}/results"
        plans_refresh.refresh_dashboards(spark, read_raw_events(spark, args.tables), url, work, properties=login).show(truncate=False)
    elif args.command == "stream":
        from eventide.sources import archive, log
        from eventide.streaming import dwell, jobs

        records = log.read_log(spark, args.brokers, args.topic, args.starting_offsets)
        if args.job == "archive":
            archive.start_archive(records, args.output, args.checkpoint, {"processingTime": TRIGGER_INTERVAL})
        elif args.job == "clean":
            jobs.start_clean_events(records, f"{args.output}/valid", f"{args.output}/dead_letters", args.checkpoint)
        else:
            dwell.start_live_dwell(jobs.clean_stream(records), args.output, args.checkpoint)
        spark.streams.awaitAnyTermination()
    elif args.command == "stream-counts":
        from eventide.sources.log import read_log
        from eventide.streaming import jobs

        log = read_log(spark, args.brokers, args.topic, args.starting_offsets, args.fail_on_data_loss)
        jobs.start_event_type_counts(log, args.checkpoint).awaitTermination()
    elif args.command == "settle":
        from eventide.plans.refresh import settle_dead_letters
        from eventide.sources.tables import read_dead_letters

        settle_dead_letters(read_dead_letters(spark, args.tables), args.events, args.quarantine).groupBy("outcome").count().show()
    elif args.command == "erase":
        from eventide.plans.erase import erase_accounts

        with open(args.accounts, encoding="utf-8") as file:
            accounts = [line.rstrip("\r\n") for line in file if line.strip()]
        print("delete once nothing reads them:", *erase_accounts(spark, accounts, args.archive, args.dead_letters, args.events), sep="\n")
    elif args.command == "publish":
        from eventide.plans import batch
        from eventide.sources import log

        log.write_log(batch.republish_clean_events(spark, args.tables), args.brokers, args.topic)
    elif args.command == "live-metrics":
        from eventide.sources.log import read_log
        from eventide.sources.offsets import starting_offsets_json
        from eventide.sources.tables import read_committed_offsets
        from eventide.streaming import jobs

        start = args.starting_offsets
        if args.resume_from:
            if not args.partitions:
                parser.error("--resume-from needs --partitions")
            start = starting_offsets_json(read_committed_offsets(spark, args.resume_from), args.partitions, args.topic)
        log = read_log(spark, args.brokers, args.topic, start)
        jobs.start_live_metrics(log, args.results, args.dead_letters, args.checkpoint, properties=login)
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
