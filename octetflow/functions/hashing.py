"""Row fingerprints over raw text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between values and the marker written for NULL in the hash input.
HASH_SEPARATOR = "||"
NULL_MARKER = "<null>"


def row_hash(columns: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the values joined by '||', NULL written as '<null>'.

    The input is not escaped, so ('a', NULL) and ('a', '<null>') hash alike. The hash
    identifies exact repeats; it is never a key.
    """
    parts = [F.coalesce(F.col(c), F.lit(NULL_MARKER)) for c in columns]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)


def hash_order(row_hash: str | Column) -> Column:
    """The first 128 bits of a hex row hash: they sort as the hash does, in a quarter of its bytes."""
    return F.unhex(F.substring(row_hash, 1, 32))
