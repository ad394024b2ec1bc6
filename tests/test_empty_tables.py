"""Every batch job over empty tables: no error, no rows (or the documented single summary row)."""

import inspect
import tempfile

import pyarrow.parquet as pq
import pytest

from eventide.plans import batch, refresh

TABLES = ["raw_events", "event_archive", "dead_letters", "committed_offsets"]


def _jobs():
    out = []
    for module in (batch, refresh):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters) == ["spark", "tables"]:
                out.append((module.__name__.rsplit(".", 1)[1], name))
    return out


@pytest.fixture(scope="module")
def empty_folder(data_dir):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for t in TABLES:
        schema = pq.read_schema(f"{data_dir}/sf0.001/{t}.parquet")
        pq.write_table(schema.empty_table(), f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("module,name", _jobs())
def test_job_on_empty_tables(spark, empty_folder, module, name):
    fn = getattr(batch if module == "batch" else refresh, name)
    rows = fn(spark, empty_folder).collect()
    if name in ("funnel",):
        assert [r.sessions for r in rows] == [0, 0, 0]
    elif name in ("product_head_share", "term_head_share"):
        assert len(rows) == 1 and rows[0].total_events == 0 and rows[0].share is None
    elif name == "dashboard_refresh":
        assert rows and all(r.rows in (0, 3) for r in rows)
    else:
        assert rows == []
