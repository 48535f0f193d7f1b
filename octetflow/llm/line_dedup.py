"""Boilerplate lines by site-relative frequency: a line that too large a share of a site's pages contain is dropped.

A menu, banner or notice is common on its own site and may occur nowhere else, so each line is
counted against the pages of its host, never against the whole corpus. A word or two may recur by
chance, a long line hardly ever does, so the share that is allowed falls with the length of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.llm.storage import stored, table

#: Lines on more than this share of a host's pages are boilerplate, however short they are.
MAX_SHARE = 0.02
#: The same for lines of at least ``LONG_LINE`` characters. In between, the share falls as the length grows.
LONG_SHARE, LONG_LINE = 0.001, 50
#: Lines on fewer pages than this stay, whatever their share of a small host.
MIN_PAGES = 5


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def allowed_share(chars: Column, max_share: float = MAX_SHARE) -> Column:
    """The share of a host's pages on which a line of so many characters may stand."""
    return F.least(F.lit(max_share), LONG_SHARE * LONG_LINE / F.least(chars, F.lit(LONG_LINE)))


def boilerplate_lines(pages: DataFrame, host: str, text: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host, the keys of its boilerplate lines: columns ``_host`` and ``_dropped``.

    Pages of one host with equal texts count as one page, so copies do not turn their own
    content into boilerplate. A host has at most (lines on a page) / ``LONG_SHARE`` such lines.
    """
    pages = pages.select(_host_key(host).alias("_host"), F.col(text).alias("_text")).where(F.col("_text").isNotNull())
    sources = pages.select("_host", F.xxhash64("_text").alias("_page"), F.split("_text", "\n").alias("_lines"))
    totals = sources.groupBy("_host", "_page").agg(F.lit(1).alias("_one")).groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    full = F.filter("_lines", lambda line: F.trim(line) != "")
    keyed = F.transform(full, lambda line: F.struct(_line_key(line).alias("_line"), F.least(F.char_length(F.trim(line)), F.lit(LONG_LINE)).alias("_chars")))
    lines = sources.select("_host", "_page", F.inline(F.array_distinct(keyed)))
    counts = lines.distinct().groupBy("_host", "_line", "_chars").agg(F.count(F.lit(1)).alias("_with")).where(F.col("_with") >= min_pages)
    return (
        counts.join(totals, "_host")
        .where(F.col("_with") > allowed_share(F.col("_chars"), max_share) * F.col("_pages"))
        .groupBy("_host")
        .agg(F.collect_list("_line").alias("_dropped"))
    )


def _host_key(host: str) -> Column:
    """The host with a mark before it, so that pages without one form a host of their own."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{host}`").cast("string")), F.lit(""))


def drop_boilerplate(
    pages: DataFrame, host: str = "source", text: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, most: float = 1.0
) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    Lines are compared without the spaces around them; lines without a word always stay. A page
    is never dropped: one that was all boilerplate keeps an empty text, and a NULL text stays NULL.
    A page that would lose more than the share ``most`` of its characters stays whole: it is a near copy of others
    rather than a page with boilerplate. Other columns come through unchanged, but ``n_lines`` and ``n_dropped`` are replaced.
    """
    # Written once: Spark then knows how small it is, and sends it to the pages if it fits.
    drops = stored(boilerplate_lines(pages, host, text, max_share, min_pages), "boilerplate-lines")
    lines = F.split(pages[text], "\n")
    dropped = F.coalesce(drops["_dropped"], F.array().cast("array<bigint>"))
    kept = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains(dropped, _line_key(line)))
    page = F.struct(*[pages[c].alias(c) for c in pages.columns])
    joined = pages.join(drops, _host_key(host) == drops["_host"], "left").select(page.alias("page"), kept.alias("kept"))
    whole, shorter = F.col("page")[text], F.array_join("kept", "\n")
    count = F.size(F.split(whole, "\n"))
    changed = (F.size("kept") < count) & (F.char_length(shorter) >= (1 - most) * F.char_length(whole))
    new = {text: F.when(changed, shorter).otherwise(whole)}
    others = [new.get(c, F.col("page")[c]).alias(c) for c in pages.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*others, count.alias("n_lines"), F.when(changed, count - F.size("kept")).otherwise(0).alias("n_dropped"))


def drop_document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that are boilerplate on their own source."""
    return drop_boilerplate(table(spark, data_dir, "documents"))
