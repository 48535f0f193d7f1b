"""From raw documents to packed training sequences: filter, clean, deduplicate, decontaminate, pack.

``STAGES`` names the stages in order. Each function takes the session, the documents that its
predecessor kept, and the data folder, which holds the labels and the benchmark. Between stages
documents are written and read again, so a lost executor costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.llm.decontamination import without_leaks
from octetflow.llm.jaccard_join import one_of_each
from octetflow.llm.line_dedup import drop_boilerplate
from octetflow.llm.packing import pack_table
from octetflow.llm.quality_rules import quality_verdicts
from octetflow.llm.storage import stored, table


def keep_fit(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned quality rules accept."""
    return quality_verdicts(docs, table(spark, data_dir, "labels")).where("kept").select(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the boilerplate lines of their sources. Near copies stay whole for the next stage."""
    cleaned = drop_boilerplate(docs, most=0.5)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, table(spark, data_dir, "benchmark")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all remaining text in token sequences."""
    return pack_table(docs)


STAGES = [
    ("quality rules", keep_fit),
    ("line dedup", clean_lines),
    ("near duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
