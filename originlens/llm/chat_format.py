"""Conversations as training text with marked turns and a loss mask, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BREAK, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What makes an opening bracket the start of a control string of a common chat template.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>|(?:start|end)_of_turn>)"


def escaped(text: Column) -> Column:
    """Put a backslash inside every control string, and one more where there are some already."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its ``segments`` (text, loss).

    ``turns`` has conv_id, turn, role and text. Turns are sorted by turn, then
    role and text; adjacent turns of one role share an opening mark. Segments
    in order make up the formatted text, and those with ``loss`` are what the
    assistant says. A null role or text counts as empty; rows without a
    conv_id form one conversation; repeated rows are turns of their own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    opens = F.filter(places, lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    merged = sorted_turns.withColumn("opens", opens).select(
        "conv_id",
        F.transform(
            "opens",
            lambda start, k: F.struct(
                F.get("turns", start)["role"].alias("role"),
                F.slice(
                    F.col("turns.text"), start + 1, F.coalesce(F.get("opens", k + 1), F.size("turns")) - start
                ).alias("texts"),
            ),
        ).alias("blocks"),
    )
    return merged.select("conv_id", F.flatten(F.transform("blocks", _segments)).alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _segments(block: Column) -> Column:
    """Opening mark and role, then each text after a break, then the closing mark."""
    silent = F.lit(False)
    said = F.transform(
        block["texts"],
        lambda text: F.array(
            _segment(F.lit(BREAK), silent), _segment(escaped(text), block["role"] == F.lit("assistant"))
        ),
    )
    return F.concat(
        F.array(_segment(F.concat(F.lit(OPEN), escaped(block["role"])), silent)),
        F.flatten(said),
        F.array(_segment(F.lit(CLOSE), silent)),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    blocks = F.filter(F.split(formatted, _literal(CLOSE)), lambda b: b != "")
    return F.flatten(
        F.transform(
            blocks,
            lambda b: F.transform(
                F.slice(F.split(b, _literal(BREAK)), 2, F.length(b)),
                lambda text: F.struct(
                    unescaped(F.substring(F.get(F.split(b, _literal(BREAK)), F.lit(0)), len(OPEN) + 1, 1 << 30)).alias("role"),
                    unescaped(text).alias("text"),
                ),
            ),
        )
    )


def _literal(mark: str) -> str:
    return rf"\Q{mark}\E"


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation says, as lengths and digests, to compare it with its source."""
    said = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), said.alias("said"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"),
        F.sha2("said", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
