"""Erasing accounts: what goes, what stays, and tables that stay readable."""

import pytest
from pyspark.sql import functions as F

from eventide.__main__ import main
from eventide.config import run_folder
from eventide.operators import ingest
from eventide.plans import erase
from eventide.schema import ENVELOPE_COLUMNS
from eventide.sources import events
from eventide.sources.tables import read_dead_letters, read_event_archive


@pytest.fixture
def stored(spark, data_dir):
    root, folder = run_folder(spark, "test_erase"), f"{data_dir}/sf0.001"
    logged = read_event_archive(spark, folder)
    events.store_run(logged, f"{root}/archive", "ingest_date")
    events.store_run(read_dead_letters(spark, folder), f"{root}/letters")
    events.store_events(ingest.clean(logged.select(*ENVELOPE_COLUMNS)), f"{root}/clean")
    return [f"{root}/{name}" for name in ("archive", "letters", "clean")]


def contents(spark, stored):
    return sorted(map(str, erase.remaining(spark, *stored[:2]).collect())), sorted(map(str, events.read_events(spark, stored[2]).collect()))


def test_which_records_belong_to_an_account(spark):
    """Made-up records; only the last four stay."""
    rows = [(b"u1", b"{}"), (None, b'{"user_id": "u1"}'), (b"x", b'cut off {"user_id": "u1'), (None, b'["u1"]'),
            (b"u10", b'{"user_id": "u10", "page_id": "u1"}'), (None, None), (b"x", b"\xff"), (b"x", b"{}")]
    marked = erase.with_owned(spark.createDataFrame([(bytearray(k) if k else k, bytearray(v) if v else v) for k, v in rows],
                                                    "key BINARY, value BINARY").coalesce(1), ["u1", "u2"])
    assert [r.owned for r in marked.collect()] == [True] * 4 + [False] * 4
    assert marked.where("owned").count() == 4


def test_nothing_of_the_account_is_left_and_a_second_run_changes_nothing(spark, stored, tmp_path, capsys):
    before = contents(spark, stored)
    assert erase.erase_accounts(spark, [], *stored) and contents(spark, stored) == before
    events_before = events.read_events(spark, stored[2])
    users = dict(events_before.groupBy("user_id").count().collect())
    account = max(users, key=users.get)
    old = erase.erase_accounts(spark, [account], *stored)
    after = contents(spark, stored)
    assert len(old) == 6 and not any(f"'{account}'" in row for row in after[1]) and len(after[1]) == len(before[1]) - users[account]
    assert len(after[0]) < len(before[0]) and set(after[0]) < set(before[0])
    (tmp_path / "accounts.txt").write_text(f"{account}\n\n")
    main(["erase", *stored, str(tmp_path / "accounts.txt")])
    assert contents(spark, stored) == after and old[0] in capsys.readouterr().out


def test_a_failed_run_leaves_every_table_whole(spark, stored):
    before = contents(spark, stored)
    broken = events.read_events(spark, stored[2]).withColumn("price", F.raise_error(F.lit("made-up fault")).cast("double"))
    with pytest.raises(Exception, match="made-up fault"):
        events.store_events(broken, stored[2])
    assert contents(spark, stored) == before
