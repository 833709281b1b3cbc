r"""Format conversations as training examples, one for each assistant reply.

A turn is written ``<|role|>text</s>``. Every assistant turn makes an example
of its own: all turns before it are context and only its text is trained on.
An example is a beginning of the formatted conversation, so the conversation
is kept once with its replies as spans; :func:`reply_examples` writes the
examples out.

Control strings inside texts and roles (``<|``, ``|>``, ``<s>``, ``</s>``,
``[INST]``, ``[/INST]``) get a backslash after their first character, one more
where some are there already. :func:`unescaped` takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</s>"
FIRST, REST = r"([<\[|])", r"(?=\\*(?:\||>|/?s>|/?INST\]))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, FIRST + REST, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, FIRST + r"\\" + REST, "$1")


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``replies``.

    ``replies`` are the spans ``start`` to ``end`` (characters, from 0) of the
    texts to train on, in order. Turns stand in the order of ``turn_col``;
    missing turn numbers come first, equal ones by role and text, and repeated
    rows are repeated turns. Missing texts and roles are empty, rows without a
    conversation id form one conversation. A conversation is one training
    text, so it must fit in one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    written = turns.select(
        F.col(conv_col),
        F.col(turn_col).alias("_turn"),
        (role == trained_role).alias("_trained"),
        F.concat(F.lit("<|"), escaped(role), F.lit("|>")).alias("_head"),
        escaped(text).alias("_text"),
    )
    order = Window.partitionBy(conv_col).orderBy("_turn", "_head", "_text")
    length = F.length("_head") + F.length("_text") + len(END)
    placed = written.withColumns(
        {"_place": F.row_number().over(order), "_end": F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(END)}
    )
    span = F.struct((F.col("_end") - F.length("_text")).alias("start"), F.col("_end").alias("end"))
    parts = F.array_sort(F.collect_list(F.struct("_place", F.concat("_head", "_text", F.lit(END)).alias("part"))))
    return placed.groupBy(conv_col).agg(
        F.array_join(F.transform(parts, lambda p: p["part"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("_trained"), span))).alias("replies"),
    )


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per reply in place of ``formatted`` and ``replies``: ``example``, ``text``, ``loss_start``, ``loss_end``.

    ``text`` ends with the reply to train on, which stands at ``loss_start`` to
    ``loss_end``. A conversation without a reply keeps one row, all context,
    whose ``example`` and span are missing.
    """
    others = [c for c in conversations.columns if c not in ("formatted", "replies", "example", "text", "loss_start", "loss_end")]
    return conversations.select(*others, "formatted", F.posexplode_outer("replies").alias("example", "_span")).select(
        *others,
        "example",
        F.when(F.col("example").isNull(), F.col("formatted"))
        .otherwise(F.concat(F.substring("formatted", F.lit(1), F.col("_span.end").cast("int")), F.lit(END)))
        .alias("text"),
        F.col("_span.start").alias("loss_start"),
        F.col("_span.end").alias("loss_end"),
    )


def loss_text(text: Column, start: Column, end: Column) -> Column:
    """The original text of the reply an example trains on."""
    return unescaped(F.substring(text, (start + 1).cast("int"), (end - start).cast("int")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, END, -1), lambda p: p != "")
    fields = F.transform(parts, lambda p: F.split(p, r"\|>", 2))
    return F.transform(
        fields, lambda f: F.struct(unescaped(F.substring(f[0], 3, 2**31 - 1)).alias("role"), unescaped(f[1]).alias("text"))
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of all text trained on, with lengths."""
    whole = format_conversations(turns)
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    examples = reply_examples(
        whole.withColumns({
            "n_turns": F.size(said).cast("long"),
            "turns_sha256": F.sha2(F.array_join(said, ""), 256),
            "formatted_chars": F.length("formatted").cast("long"),
        })
    )
    reply = loss_text(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    replies = F.array_sort(F.collect_list(F.when(F.col("example").isNotNull(), F.struct("example", reply.alias("reply")))))
    return (
        examples.groupBy("conv_id", "n_turns", "turns_sha256", "formatted_chars")
        .agg(F.array_join(F.transform(replies, lambda r: r["reply"]), "").alias("_trained"))
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("_trained").cast("long").alias("loss_chars"),
            F.sha2("_trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
