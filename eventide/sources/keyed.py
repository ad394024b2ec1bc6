"""Keyed tables in a shared folder: written in parts, merged as they pile up, read through a commit.

Each batch writes its rows as one new part and then a commit, a small JSON file that lists
the table's parts in order. Readers follow the newest commit, so they see all of a batch or none of
it. Where two parts hold a key, the later one counts; in a table of sums (``add``), their numbers are added.

Every ``MERGE_AT`` parts of one level become a part of the next level, with only the newest row of each key. So a
table of n batches has some ``MERGE_AT * log(n)`` parts, and a row is rewritten a few times in its life.
Parts that a merge replaced are deleted by the process that wrote them, once ``KEPT_COMMITS`` newer commits exist; a reader must
have finished by then. What an ended process left behind is for the storage to expire.
"""

from __future__ import annotations

import json
import uuid
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MERGE_AT = 8
KEPT_COMMITS = 100

# Parts of this process that no commit lists any more, with the number of the commit that dropped them.
_replaced: deque[tuple[int, str]] = deque()
_own_parts: set[str] = set()


class _Folder:
    """Small files of a folder, wherever Hadoop's file systems can reach it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm, self._gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path, self._files = path, self._at(path).getFileSystem(self._conf)

    def _at(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def read(self, name: str) -> str | None:
        path = self._at(f"{self._path}/{name}")
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str, replace: bool) -> bool:
        """Writes a whole file or none; False if it exists and must not be replaced."""
        draft, target = self._at(f"{self._path}/.{uuid.uuid4().hex}"), self._at(f"{self._path}/{name}")
        self._files.mkdirs(target.getParent())
        stream = self._files.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        options = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        how = self._gateway.new_array(options, 1)
        how[0] = options.OVERWRITE if replace else options.NONE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._files.getUri(), self._conf)
        try:
            context.rename(self._files.makeQualified(draft), self._files.makeQualified(target), how)
        except Exception:
            self._files.delete(draft, False)
            if replace or not self._files.exists(target):
                raise
            return False
        return True

    def delete(self, path: str) -> None:
        self._files.delete(self._at(path), True)


def _newest(folder: _Folder) -> tuple[int, dict | None]:
    """Number and content of the newest commit. The file ``newest`` may lag behind, so later numbers are tried."""
    number = int(folder.read("commits/newest") or 0)
    commit = folder.read(f"commits/{number}") if number else None
    while (later := folder.read(f"commits/{number + 1}")) is not None:
        number, commit = number + 1, later
    return number, json.loads(commit) if commit else None


def _rows(spark: SparkSession, parts: list[dict], table: dict) -> DataFrame:
    """One row for each key in ``parts``, which are in order: the newest, or the sum."""
    kind, keys = StructType.fromJson(json.loads(table["schema"])), table["keys"]
    rows = spark.read.schema(kind).parquet(*[p["path"] for p in parts])
    if len(parts) == 1:
        return rows
    if table["sums"]:
        return rows.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in kind if f.name not in keys]).select(*kind.names)
    order = F.create_map(*[F.lit(x) for n, p in enumerate(parts) for x in (p["path"].rsplit("/", 1)[1], n)])
    together = rows.select("*", order[F.element_at(F.split("_metadata.file_path", "/"), -2)].alias("_part"))
    newest = together.groupBy(*keys).agg(F.max_by(F.struct(*kind.names), "_part").alias("_row"))
    return newest.select(*[c if c in keys else F.col(f"_row.{c}") for c in kind.names])  # keys as grouped, so that filters get below


def exists(spark: SparkSession, path: str) -> bool:
    return _newest(_Folder(spark, path))[1] is not None


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table as of its newest commit. Filters on key columns reach the files."""
    _, commit = _newest(_Folder(spark, path))
    if commit is None:
        raise FileNotFoundError(f"no table in {path}")
    return _rows(spark, commit["parts"], commit)


def read_keys(spark: SparkSession, path: str) -> DataFrame:
    """The keys in the table, to look up which it has: one that came in several parts is there as often, as no part is compared with another."""
    _, commit = _newest(_Folder(spark, path))
    if commit is None:
        raise FileNotFoundError(f"no table in {path}")
    kind = StructType.fromJson(json.loads(commit["schema"]))
    return spark.read.schema(kind).parquet(*[p["path"] for p in commit["parts"]]).select(*commit["keys"])


def committed(spark: SparkSession, path: str, writer: str) -> int:
    """The last batch of ``writer`` that the table holds; -1 if none."""
    _, commit = _newest(_Folder(spark, path))
    return commit["batches"].get(writer, -1) if commit else -1


def _store(rows: DataFrame, path: str, keys: list[str]) -> str:
    part = f"{path}/parts/{uuid.uuid4().hex}"
    rows.sortWithinPartitions(*keys).write.parquet(part)
    _own_parts.add(part)
    return part


def upsert(rows: DataFrame, path: str, keys: list[str], writer: str | None = None, batch_id: int = 0) -> None:
    """Adds ``rows`` (one for each key at most) to the table, in place of those with equal keys.

    A batch that ``writer`` has committed before changes nothing. All batches of a table have the same columns.
    """
    _append(rows, path, keys, writer, batch_id, sums=False)


def add(rows: DataFrame, path: str, keys: list[str], writer: str, batch_id: int) -> None:
    """Adds the numbers of ``rows`` (one for each key at most) to those of equal keys in a table of sums.

    Stored rows are not read for it. A batch that ``writer`` has committed before changes nothing, so each one counts once.
    """
    _append(rows, path, keys, writer, batch_id, sums=True)


def _append(rows: DataFrame, path: str, keys: list[str], writer: str | None, batch_id: int, sums: bool) -> None:
    spark, folder = rows.sparkSession, _Folder(rows.sparkSession, path)
    if writer and committed(spark, path, writer) >= batch_id:
        return
    part = {"path": _store(rows, path, keys), "level": 0}
    while True:
        number, last = _newest(folder)
        last = last or {"keys": keys, "sums": sums, "schema": rows.schema.json(), "parts": [], "batches": {}}
        if _commit(folder, number + 1, last | {"parts": [*last["parts"], part], "batches": last["batches"] | ({writer: batch_id} if writer else {})}):
            break
    _merge(spark, folder, path)


def _commit(folder: _Folder, number: int, content: dict) -> bool:
    if not folder.write(f"commits/{number}", json.dumps(content), replace=False):
        return False
    folder.write("commits/newest", str(number), replace=True)
    return True


def _merge(spark: SparkSession, folder: _Folder, path: str) -> None:
    """Merges the newest parts while there are enough of one level; gives way to any other writer."""
    while True:
        number, last = _newest(folder)
        parts = last["parts"]
        level = parts[-1]["level"]
        same = [p for p in parts if p["level"] == level]
        if len(same) < MERGE_AT or same != parts[-len(same):]:
            break
        merged = _store(_rows(spark, same, last), path, last["keys"])
        if not _commit(folder, number + 1, last | {"parts": [*parts[: -len(same)], {"path": merged, "level": level + 1}]}):
            break
        _replaced.extend((number + 1, p["path"]) for p in same if p["path"] in _own_parts)
    own = [x for x in list(_replaced) if x[1].startswith(f"{path}/parts/") and x[0] + KEPT_COMMITS <= number]
    for gone in own:
        folder.delete(gone[1])
        _replaced.remove(gone)
        _own_parts.discard(gone[1])
