"""Chat formatting with a grammar round trip: what is written is read back, and conflicts are escaped until both agree.

The template writes every turn as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. A deterministic parser cuts formatted text at these control strings. A turn that
does not come back as it was, because its text holds a control string or its role a line break, is
escaped: each control string inside it gets a backslash, ``<\\|im_end|>``, and the parser takes one
backslash away. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from octetflow.llm.storage import table

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
CONTROL = r"<\|im_(?:start|end)\|>"
#: A control string with any number of backslashes, and one with at least one.
PLAIN, ESCAPED = r"<(\\*)\|(im_start|im_end|br)\|>", r"<\\(\\*)\|(im_start|im_end|br)\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, PLAIN, r"<\\$1|$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "<$1|$2|>")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of formatted text, as an array of (role, text)."""
    cut = F.split(formatted, CONTROL)
    turns = F.filter(cut, lambda _, i: i % 2 == 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.char_length(role) + 2, F.char_length(part))
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def _reads_back(role: Column, text: Column, written: Column) -> Column:
    """Whether ``written`` parses to exactly this one turn, with nothing left around it."""
    alone = F.size(F.split(written, CONTROL)) == 3
    return alone & (parse(written) == F.array(F.struct(role.alias("role"), text.alias("text"))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``n_turns``, ``formatted`` and ``loss_spans``, the assistant texts' places in it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    turn (NULL first), then role and text, and repeated rows stay. A NULL role or text is an empty
    one, a NULL conv_id is a conversation of its own, and no rows give no rows. A span is
    (start, length) in characters from 0 and covers the text as written, with its escapes. A
    conversation is one value, so it has to fit in a task; turns are checked and escaped before
    they are gathered. A turn that no escaping brings back fails the job.
    """
    source = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    plain = source.withColumn("written", render(F.col("role"), F.col("text")))
    checked = plain.withColumn("safe", _reads_back(F.col("role"), F.col("text"), F.col("written")))
    role = F.when(F.col("safe"), F.col("role")).otherwise(F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)))
    text = F.when(F.col("safe"), F.col("text")).otherwise(escape(F.col("text")))
    escaped = checked.select("conv_id", "turn", "safe", F.col("role").alias("was_role"), F.col("text").alias("was_text"), role.alias("role"), text.alias("text"))
    escaped = escaped.withColumn("written", render(F.col("role"), F.col("text")))
    same = F.col("safe") | _reads_back(F.col("was_role"), F.col("was_text"), F.col("written"))
    final = escaped.withColumn("written", F.when(same, F.col("written")).otherwise(F.raise_error(F.lit("a turn does not read back as it was written"))))
    order = ["turn", "was_role", "was_text"]
    before = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = final.withColumn("at", F.coalesce(F.sum(F.char_length("written")).over(before), F.lit(0)))
    start = F.col("at") + F.char_length("role") + len(START) + 1
    span = F.struct(start.alias("start"), F.char_length("text").cast("long").alias("length"))
    parts = F.array_sort(F.collect_list(F.struct("at", "written")))
    spans = F.array_sort(F.collect_list(F.when(F.col("was_role") == "assistant", span)))
    return placed.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.array_join(F.transform(parts, lambda p: p["written"]), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and digest what is read back from the formatted text and from its loss spans."""
    formatted = format_conversations(turns)
    back = formatted.withColumn("turns", parse(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    with_loss = back.withColumn("loss", F.array_join(masked, ""))
    return with_loss.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def format_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation of the table in the template, with its loss spans."""
    return format_conversations(table(spark, data_dir, "conversations"))
