"""Reference SQL (DuckDB dialect) for the batch jobs, one file per job of the same name.

Each file states in plain SQL what the Spark job returns; the tests compare
the two over the same tables. Files that do not begin with ``WITH`` build on
``validated_records.sql``, the shared parse-repair-validate-deduplicate
steps, and continue its ``WITH`` list. Those steps read ``log_records``: the
raw topic by default, or the log named by a ``-- log: NAME`` line
(``log_NAME.sql``: dead letters at their source position, or the replayed
retention window).
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_SHARED = "validated_records"
_LOG_PREFIX = "log_"


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    if _body(text).upper().startswith("WITH"):
        return text
    log = "raw_events"
    for line in text.splitlines():
        if line.strip().startswith("-- log:"):
            log = line.split(":", 1)[1].strip()
    source = (_HERE / f"{_LOG_PREFIX}{log}.sql").read_text()
    shared = (_HERE / f"{_SHARED}.sql").read_text()
    return f"WITH\n{source}\n{shared}\n{text}"


def names() -> list[str]:
    """The jobs stated here: every file but the shared steps and the logs that they read."""
    parts = ("src AS", "log_records AS", "first_letters AS")
    return sorted(p.stem for p in _HERE.glob("*.sql") if not _body(p.read_text()).startswith(parts))
