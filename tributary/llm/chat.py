"""Format conversations for training, with a loss mask over the assistant's words.

A conversation becomes one text. Adjacent turns of the same role share one
header, ``### role: ``, and every turn ends with ``</turn>``. A backslash keeps
control strings apart from the same strings inside a text, so the turns can be
read back exactly. Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, NAME_END, TURN_END = "### ", ": ", "</turn>"
#: A backslash goes before every backslash, before the third # of a header and before the / of a turn's end.
CONTROL = r"\\|(?<=##)#|(?<=<)/(?=turn>)"
#: Turns gathered at once; longer conversations are put together from such blocks.
BLOCK = 256


def escaped(text: Column) -> Column:
    """A text without control strings."""
    return F.regexp_replace(text, CONTROL, r"\\$0")


def unescaped(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and segments, the same text cut where the loss mask changes.

    ``segments`` holds (text, learned) in order; joined, the texts are
    ``formatted``. Turns are sorted by turn, then role and text; a null turn
    comes first. Null roles and texts are empty, a null conv_id is a
    conversation of its own, repeated rows are repeated turns, and other
    columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), escaped(text).alias("text"))
    blocks = (turns.groupBy("conv_id", F.floor(F.col("turn") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    whole = (blocks.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("block", "turns"))).alias("blocks"))
             .select("conv_id", F.flatten(F.col("blocks.turns")).alias("turns")))
    previous = F.concat(F.array(F.lit(None).cast("string")), F.col("turns.role"))

    def pieces(turn: Column, at: Column) -> Column:
        same = F.get(previous, at).eqNullSafe(turn["role"])
        name = F.regexp_replace(escaped(turn["role"]), ":", r"\\:")
        return F.array(
            F.struct(F.when(same, "").otherwise(F.concat(F.lit(HEADER), name, F.lit(NAME_END))).alias("text"),
                     F.lit(False).alias("learned")),
            F.struct(turn["text"].alias("text"), (turn["role"] == learned_role).alias("learned")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("learned")))

    cut = whole.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return cut.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    header = rf"(?s)^{HEADER}([^:\\]*+(?:\\.[^:\\]*+)*+){NAME_END}"

    def message_turns(message: Column) -> Column:
        texts = F.split(F.regexp_replace(message, header, ""), TURN_END)
        role = unescaped(F.regexp_extract(message, header, 1))
        return F.transform(F.slice(texts, 1, F.size(texts) - 1),
                           lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(F.split(formatted, f"(?<={TURN_END})(?={HEADER})"), message_turns))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, as read back from them: one row of counts and SHA-256 digests each.

    turns_sha256 covers role, newline, text, newline of every turn; loss_chars
    and loss_sha256 cover the joined texts under the loss mask.
    """
    read = format_conversations(conversations).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        unescaped(F.array_join(F.filter("segments", lambda s: s["learned"])["text"], "")).alias("learned"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
