"""Text expressions: byte decoding and search-term normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bytes_to_text(col: Column | str) -> Column:
    """UTF-8 bytes to text; bytes outside a valid UTF-8 sequence become U+FFFD.

    Null stays null and empty bytes give empty text.
    """
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def text_to_bytes(col: Column | str) -> Column:
    """Text to its UTF-8 bytes."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("binary")


def search_term(query: Column | str) -> Column:
    """The normalised search term: outer U+0020 spaces removed, then lower case.

    Lower-casing is the locale-independent Unicode mapping, so ``KIŞ`` gives
    ``kiş``. Inner spaces and the Unicode form are kept, so composed and
    decomposed spellings stay different terms.

    Plain ``lower`` follows the JVM's default locale for non-ASCII text (a
    Turkish locale would give ``kış``); under the ``UNICODE`` collation it
    uses the root locale. The result is collated back to binary, so terms
    group and compare byte by byte.
    """
    q = F.col(query) if isinstance(query, str) else query
    return F.collate(F.lower(F.collate(F.btrim(q, F.lit(" ")), "UNICODE")), "UTF8_BINARY")
