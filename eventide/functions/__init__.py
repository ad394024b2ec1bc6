"""Column expressions shared by batch and streaming jobs. All are built-in
Spark expressions, so they run inside whole-stage code generation."""

from eventide.functions.text import bytes_to_text, search_term, text_to_bytes
from eventide.functions.time import parse_event_time, utc_day

__all__ = [
    "bytes_to_text", "search_term", "text_to_bytes", "parse_event_time", "utc_day",
]
