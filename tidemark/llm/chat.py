"""Training examples from conversations: one for every reply, with all turns before it.

Only the reply is trainable.  User turns stand between ``[INST]`` and ``[/INST]``,
replies end with ``</s>`` and turns of other roles name their role.  Where a text holds
such a control string, a backslash after its first character keeps it from being one;
reading takes exactly that backslash out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"/?s>|/?INST\]|/?ROLE\]|TEXT\]"
_TURN = (r"(?s)\[INST\] (.*?) \[/INST\]|\[ROLE\] (.*?) \[TEXT\] (.*?) \[/ROLE\]|(.*?)</s>")


def escape(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def _marked(role: Column, text: Column) -> Column:
    return (F.when(role == "user", F.concat(F.lit("[INST] "), escape(text), F.lit(" [/INST]")))
            .when(role == "assistant", F.concat(escape(text), F.lit("</s>")))
            .otherwise(F.concat(F.lit("[ROLE] "), escape(role), F.lit(" [TEXT] "), escape(text), F.lit(" [/ROLE]"))))


def format_replies(turns: DataFrame) -> DataFrame:
    """One example for each assistant turn: conv_id, example, text, loss_start, loss_end.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn, then role
    and text; a null role or text counts as empty and repeated rows as turns of their
    own.  The characters of ``text`` from loss_start up to loss_end are trainable.  If
    a conversation doesn't end with a reply, one more example without trainable text
    holds all its turns, so that none is lost.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", role.alias("role"), text.alias("text"), _marked(role, text).alias("marked")))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda n: (
        (F.get("turns", n - 1)["role"] == "assistant") | (n == F.size("turns"))))
    cut = talks.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    last = F.get("turns", F.col("end") - 1)
    before = F.array_join(F.slice("turns.marked", 1, F.col("end") - 1), "")
    reply = last["role"] == "assistant"
    built = cut.select("conv_id", "example", before.alias("before"), last["marked"].alias("last"), reply.alias("reply"))
    start = F.length("before") + F.when(F.col("reply"), 0).otherwise(F.length("last"))
    end = F.length("before") + F.length("last") - F.when(F.col("reply"), len("</s>")).otherwise(0)
    return built.select("conv_id", "example", F.concat("before", "last").alias("text"),
                        start.alias("loss_start"), end.alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns in an example's text: an array of structs of role and text."""
    return F.transform(F.regexp_extract_all(text, F.lit(_TURN), F.lit(0)), lambda turn: F.struct(
        F.when(turn.startswith("[INST] "), "user")
        .when(turn.startswith("[ROLE] "), unescape(F.regexp_extract(turn, _TURN, 2)))
        .otherwise("assistant").alias("role"),
        unescape(F.concat(*(F.regexp_extract(turn, _TURN, k) for k in (1, 3, 4)))).alias("text")))


def digest(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    Returns conv_id, n_turns, turns_sha256 (role and text of every turn, each followed
    by a line feed), loss_chars and loss_sha256 (the trainable texts one after the
    other) and formatted_chars (length of all examples together).
    """
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    talks = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", loss.alias("text")))).alias("losses"))
    read = talks.select("conv_id", "formatted_chars", read_turns(F.col("whole")).alias("turns"),
                        F.array_join("losses.text", "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
