"""Keyed tables in a folder: many batches, merges, replays and readers. All rows are made up for the tests."""

import random

import pytest

from eventide.config import run_folder
from eventide.sources import keyed, results

SCHEMA = "day long, item string, n long"


def test_many_batches_read_like_one_dict(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MERGE_AT", 3)
    monkeypatch.setattr(keyed, "KEPT_COMMITS", 4)
    path, draw, expected = f"{run_folder(spark, 'test')}/table", random.Random(2), {}
    assert not keyed.exists(spark, path)
    for batch in range(30):
        rows = {(draw.randrange(4), draw.choice([None, "a", "b", "ç"])): batch for _ in range(5)}
        expected |= rows
        frame = spark.createDataFrame([(*k, n) for k, n in rows.items()], SCHEMA).coalesce(1)
        keyed.upsert(frame, path, ["day", "item"], "job", batch)
        keyed.upsert(frame.selectExpr("day", "item", "-1L as n"), path, ["day", "item"], "job", batch)  # delivered again
        if batch % 7 == 0 or batch == 29:
            assert {(r.day, r.item): r.n for r in keyed.read(spark, path).collect()} == expected
    _, commit = keyed._newest(keyed._Folder(spark, path))
    assert len(commit["parts"]) <= 2 * 4 and commit["batches"] == {"job": 29}
    folder = spark.sparkContext._jvm.java.io.File(f"{path}/parts".removeprefix("file:"))
    assert len(folder.list()) < 20  # merged parts are gone


def test_half_written_batches_and_other_writers(spark):
    path = f"{run_folder(spark, 'test')}/table"
    rows = lambda n: spark.createDataFrame([(1, "a", n)], SCHEMA)
    keyed.upsert(rows(1), path, ["day", "item"])
    before = keyed.read(spark, path)
    rows(9).write.parquet(f"{path}/parts/half")  # a writer that was lost before its commit
    folder = keyed._Folder(spark, path)
    number, commit = keyed._newest(folder)
    assert not keyed._commit(folder, number, commit)  # another writer was first
    folder.write("commits/newest", "0", replace=True)  # a lost or late note is no harm
    assert [r.n for r in keyed.read(spark, path).collect()] == [1]
    keyed.upsert(rows(2), path, ["day", "item"])
    assert [r.n for r in before.collect()] == [1] and [r.n for r in keyed.read(spark, path).collect()] == [2]
    with pytest.raises(FileNotFoundError):
        keyed.read(spark, f"{path}/none")


def test_filters_on_keys_reach_the_files(spark, capsys):
    url = run_folder(spark, "test")
    for n in range(2):
        results.upsert(spark.range(100).selectExpr("id as day", "'a' as item", f"{n}L as n"), url, "t", ["day", "item"])
    results.read_table(spark, url, "t").where("day > 97").explain()
    plan = capsys.readouterr().out
    assert "GreaterThan(day,97)" in plan
