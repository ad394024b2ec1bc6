"""Keyed result tables behind the dashboards, in a folder or in a database.

``upsert`` keeps one row per key. Below a folder on shared storage, tables are kept by
``eventide.sources.keyed``: batches become visible as a whole, and reading costs what the
table holds, however many batches wrote it.

Where ``url`` is a JDBC URL the table lives in that database: each batch is written to a
staging table with Spark's JDBC writer (in parallel, from the executors), then
one ``MERGE`` statement folds it into the target. A delivered row overwrites
the stored one and is never added to it, so replaying a batch changes nothing.
``MERGE`` is standard SQL (PostgreSQL 15+, Derby, and others); the embedded
Derby database that ships with Spark serves single-process runs and tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import checkpoint_root
from eventide.sources import keyed

# Column holding a digest of the key columns; the target is indexed on it, so
# each merge is an index lookup per staged row whatever the key's types and nulls.
KEY_COLUMN = "row_key"

# The digest is hex text of fixed width; stored as VARCHAR so it can be indexed.
_KEY_TYPE = "VARCHAR(64)"


def local_database_url(spark: SparkSession, name: str = "results") -> str:
    """URL of an embedded database below the checkpoint folder, for single-process runs."""
    return database_url_at(f"{checkpoint_root(spark)}/{name}_db")


def database_url_at(path: str) -> str:
    """URL of an embedded database stored in the folder ``path``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
    return f"jdbc:derby:{path};create=true"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _connect(spark: SparkSession, url: str, properties: dict[str, str] | None):
    props = _jvm(spark).java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    if url.startswith("jdbc:derby:"):
        _jvm(spark).java.lang.Class.forName("org.apache.derby.iapi.jdbc.AutoloadedDriver")
    return _jvm(spark).java.sql.DriverManager.getConnection(url, props)


def _execute(spark: SparkSession, url: str, properties: dict[str, str] | None, statements: list[str]) -> None:
    conn = _connect(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for sql in statements:
            st.executeUpdate(sql)
        conn.commit()
        st.close()
    finally:
        conn.close()


def _in_database(url: str) -> bool:
    return url.startswith("jdbc:")


def table_exists(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> bool:
    if not _in_database(url):
        return keyed.exists(spark, f"{url}/{table}")
    conn = _connect(spark, url, properties)
    try:
        meta = conn.getMetaData()
        for name in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, name, None)
            found = rs.next()
            rs.close()
            if found:
                return True
        return False
    finally:
        conn.close()


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def key_digest(keys: list[str]) -> F.Column:
    """SHA-256 of the key columns' JSON text; equal keys, nulls included, give equal digests."""
    return F.sha2(F.to_json(F.struct(*[F.col(k) for k in keys])), 256)


def merge_statement(target: str, staging: str, columns: list[str], keys: list[str]) -> str:
    """``MERGE`` of ``staging`` into ``target`` on the key digest column."""
    on = f"t.{_q(KEY_COLUMN)} = s.{_q(KEY_COLUMN)}"
    values = [c for c in columns if c not in keys and c != KEY_COLUMN]
    update = ", ".join(f"{_q(c)} = s.{_q(c)}" for c in values)
    cols = ", ".join(_q(c) for c in columns)
    vals = ", ".join(f"s.{_q(c)}" for c in columns)
    matched = f" WHEN MATCHED THEN UPDATE SET {update}" if values else ""
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on}{matched}"
        f" WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def upsert(
    df: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    properties: dict[str, str] | None = None,
    writer: str | None = None,
    batch_id: int = 0,
) -> None:
    """Upserts ``df`` into the keyed table ``table`` below the folder, or in the database, ``url``.

    ``df`` must hold at most one row per key (an aggregate's output does).
    A folder leaves out a batch that ``writer`` has delivered before. In a database,
    the staging table is private to this call, so concurrent queries and
    replays of the same batch do not interfere.
    """
    if not _in_database(url):
        keyed.upsert(df, f"{url}/{table}", keys, writer, batch_id)
        return
    spark = df.sparkSession
    staging = f"stg_{uuid.uuid4().hex[:16]}"
    opts = dict(properties or {})
    staged = df.withColumn(KEY_COLUMN, key_digest(keys))
    if url.startswith("jdbc:derby:"):
        # The embedded database has one writer process; more connections only contend for its locks.
        staged = staged.coalesce(2)
    writer = staged.write.mode("overwrite").option("batchsize", 5000)
    writer = writer.option("createTableColumnTypes", f"{KEY_COLUMN} {_KEY_TYPE}")
    writer.jdbc(url, staging, properties=opts)
    statements = []
    if not table_exists(spark, url, table, properties):
        statements.append(f"CREATE TABLE {table} AS SELECT * FROM {staging} WITH NO DATA")
        statements.append(f"CREATE UNIQUE INDEX {table}_key ON {table} ({_q(KEY_COLUMN)})")
    statements.append(merge_statement(table, staging, staged.columns, keys))
    statements.append(f"DROP TABLE {staging}")
    _execute(spark, url, properties, statements)


def read_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None, connections: int = 16
) -> DataFrame:
    """A result table as a DataFrame: the newest row of each key. A database is read over ``connections`` at a time."""
    if not _in_database(url):
        return keyed.read(spark, f"{url}/{table}")
    # The digests are spread evenly, so ranges of their first hex digit share the rows.
    starts = [f"{n:x}" for n in range(0, 16, max(1, 16 // connections))]
    column = _q(KEY_COLUMN)
    ranges = [f"{column} >= '{a}'" + (f" AND {column} < '{b}'" if b else "") for a, b in zip(starts, [*starts[1:], None], strict=True)]
    return spark.read.jdbc(url, table, predicates=ranges, properties=dict(properties or {})).drop(KEY_COLUMN)
