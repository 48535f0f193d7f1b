"""Silver cleaning: typing, poll deduplication and the interface dimension."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from octetflow.functions.hashing import hash_order
from octetflow.functions.parsing import strict_integer, utc_timestamp
from octetflow.schemas import MASTER_COLUMNS, POLL_COLUMNS, SERIES_KEYS
from octetflow.sources.store import CheckFailed, written_once

# Target type of each typed poll column; the others stay text.
POLL_TYPES = {
    "poll_ts": "timestamp",
    "in_octets": "bigint",
    "out_octets": "bigint",
    "if_speed_mbps": "int",
    "sys_uptime_s": "bigint",
}


def typed_poll_column(name: str, raw: Column | None = None, integer: Callable[[Column, str], Column] = strict_integer) -> Column:
    """The typed form of one raw poll column under the cleaning rules; ``integer`` reads whole numbers."""
    raw = F.col(name) if raw is None else raw
    kind = POLL_TYPES.get(name)
    if kind is None:
        return raw
    if kind == "timestamp":
        return utc_timestamp(raw)
    return integer(raw, kind)


def type_polls(df: DataFrame, integer: Callable[[Column, str], Column] = strict_integer) -> DataFrame:
    """Type the nine poll columns in place; unparseable values become NULL, rows stay.

    Other columns (lineage, landing order) pass through unchanged.
    """
    return df.withColumns({c: typed_poll_column(c, integer=integer) for c in POLL_TYPES})


def dedupe_first(df: DataFrame, key: str = "poll_id", order_by: Sequence[str | Column] = ("ingested_at", "row_hash")) -> DataFrame:
    """Keep one row per ``key`` (NULL keys form one group): the first in ``order_by``.

    Written as ``row_number() == 1`` so Spark plans a partial group limit on the map
    side of the shuffle: a key holding a large share of all rows is cut to one row
    per map task before it moves. Rows are ordered by a short form of ``row_hash``, so that
    the hash itself, longer than all typed values together, moves only if it is used later.
    """
    short = {c: "_hash_order" for c in order_by if isinstance(c, str) and c == "row_hash"}
    df = df.withColumns({new: hash_order(c) for c, new in short.items()}) if short else df
    order = [F.col(short.get(c, c)).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank", *short.values())


def clean_polls(landed: DataFrame, order_by: Sequence[str | Column] = ("ingested_at", "row_hash")) -> DataFrame:
    """Typed polls, one row per poll_id, first landing (then lowest row hash) winning."""
    typed = type_polls(landed)
    return dedupe_first(typed, "poll_id", order_by).select(*POLL_COLUMNS)


def trim_keys(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from key columns."""
    return df.withColumns({k: F.trim(F.col(k)) for k in keys})


def clean_dimension(raw_master: DataFrame) -> DataFrame:
    """Interface dimension: keys trimmed, capacity typed; one row per raw row."""
    typed = trim_keys(raw_master).withColumn("rated_mbps", strict_integer("rated_mbps", "int"))
    return typed.select(*MASTER_COLUMNS)


def key_counts(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows per key tuple; NULL is a value and equal NULLs are equal."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def duplicate_keys(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Key tuples that occur more than once, with their row counts."""
    return key_counts(df, keys).where(F.col("n") > 1)


def require_unique_keys(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, check_name: str = "interface_keys_unique") -> None:
    """Raise :class:`CheckFailed` when a key tuple repeats, naming the table that lists all of them and the first 20."""
    if not duplicate_keys(df, keys).isEmpty():
        dups = written_once(duplicate_keys(df, keys), "repeated-keys")
        total, sample = dups.count(), dups.orderBy(*keys).limit(20).collect()
        names = ", ".join(repr(tuple(r[k] for k in keys)) for r in sample)
        raise CheckFailed(check_name, f"{total} key pair(s) repeat, all listed in {dups.inputFiles()[0].rpartition('/')[0]}: {names}")


def padded_values(df: DataFrame, columns: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows whose value in any of ``columns`` carries leading or trailing spaces."""
    cond = None
    for c in columns:
        one = F.col(c) != F.trim(F.col(c))
        cond = one if cond is None else (cond | one)
    return df.where(cond)
