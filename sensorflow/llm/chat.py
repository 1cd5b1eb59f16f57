"""Format conversations as training examples: one per assistant turn, with all turns before it as context.

Only the last reply of an example is trained on. A turn is written as `<s>role`, a line feed, its
text, a line feed and `</s>`. These two marks inside roles and texts get a backslash before them,
in addition to those that are there, and lose it again when read, so every text can be read back.
All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPE = (r"(\\*</?s>)", r"\\$1")
_UNESCAPE = (r"\\(\\*</?s>)", "$1")
_TURN = r"(?s)<s>(.*?\n)</s>"


def escape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, *_ESCAPE)


def unescape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, *_UNESCAPE)


def format_replies(turns: DataFrame) -> DataFrame:
    """turns: conv_id, turn, role, text. Returns conv_id, example, formatted, loss_start and loss_length.

    One example per assistant turn, numbered from 0, and one without a reply to train on
    (loss_length null) for the whole conversation if it doesn't end in an assistant turn, so that no
    turn is lost. loss_start and loss_length: the characters of `formatted` to train on. Turns are in the
    order of turn, then role and text; nulls come first and are empty. Rows without a conv_id are one conversation.
    """
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    opened = lambda t: F.concat(F.lit("<s>"), escape(t["role"]), F.lit("\n"))
    written = F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"), F.concat(opened(t), escape(t["text"]), F.lit("\n</s>")).alias("text"),
        F.length(opened(t)).alias("head"), F.length(escape(t["text"])).alias("length")))
    whole = whole.select("conv_id", written.alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda n: F.get("turns", n - 1)["reply"] | (n == F.size("turns")))
    examples = whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "n"))
    last = F.get("turns", F.col("n") - 1)
    return examples.select(
        "conv_id", "example", F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("n")), lambda t: t["text"]), "").alias("formatted"),
        last.alias("last")).select(
        "conv_id", "example", "formatted",
        (F.length("formatted") - F.length("last.text") + F.col("last.head")).alias("loss_start"),
        F.when(F.col("last.reply"), F.col("last.length")).alias("loss_length"))


def read_examples(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples: conv_id, turns (each `role`, line feed, text, line feed) and replies.

    replies: the text under each example's loss mask, in order.
    """
    reply = F.expr("substring(formatted, loss_start + 1, loss_length)")
    joined = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("formatted"), F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("loss_length").isNotNull(), F.struct("example", reply.alias("text"))))).alias("replies"))
    return joined.select(
        "conv_id", F.transform(F.regexp_extract_all("formatted", F.lit(_TURN), F.lit(1)), unescape).alias("turns"),
        F.transform("replies", lambda r: unescape(r["text"])).alias("replies"), "formatted_chars")


def digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the examples back and digest what was read, one row per conversation."""
    read = read_examples(format_replies(conversations))
    text, replies = F.array_join("turns", ""), F.array_join("replies", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                       F.length(replies).cast("long").alias("loss_chars"), F.sha2(replies, 256).alias("loss_sha256"), "formatted_chars")
