"""Format conversations as training examples, one per assistant turn.

Every assistant turn becomes an example that holds all turns before it as context and trains on that
reply alone. Turns are marked by control strings that begin with ``<|``. In roles and texts a backslash
is put after each ``<`` and ``[``, the characters that open control strings of chat templates, so no text
can imitate a marker; taking those backslashes out gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.corpus import whole_text

_TURN, _TEXT, _END = "<|turn|>", "<|text|>", "<|end|>"
_OPENERS = "<["
_ESCAPE = "\\"


def escape(text: Column) -> Column:
    for opener in _OPENERS:
        text = F.replace(text, F.lit(opener), F.lit(opener + _ESCAPE))
    return text


def unescape(text: Column) -> Column:
    for opener in _OPENERS:
        text = F.replace(text, F.lit(opener + _ESCAPE), F.lit(opener))
    return text


def _head(turn: Column) -> Column:
    return F.concat(F.lit(_TURN), escape(turn["role"]), F.lit(_TEXT))


def format_examples(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """``conversation``, ``last_turn``, ``formatted``, ``loss_start`` and ``loss_length`` per example.

    An example ends with the turn numbered ``last_turn`` (from 1). The loss mask covers ``loss_length``
    characters from the 0-based ``loss_start``: the reply's text without its markers. A conversation that
    does not end with a reply has one more example, of all its turns and with an empty mask, so that no turn
    is lost. Turns are ordered by number, then role and text; NULL roles and texts are empty, NULL turn
    numbers come first and repeated rows stay. Other columns are ignored. The work grows with the square of
    a conversation's turns, as every reply repeats what precedes it.
    """
    said = F.struct(
        F.col(turn_col).alias("turn"), whole_text(role_col).alias("role"), whole_text(text_col).alias("text")
    )
    talks = turns.groupBy(F.col(conversation_col).alias("conversation")).agg(
        F.sort_array(F.collect_list(said)).alias("turns")
    )
    parts = talks.select(
        "conversation",
        "turns",
        F.transform("turns", lambda t: F.concat(_head(t), escape(t.text), F.lit(_END))).alias("parts"),
    )
    count = F.size("turns")
    last = F.filter(
        F.sequence(F.lit(1), count),
        lambda i: (F.element_at("turns", i).role == trained_role) | (i == count),
    )
    ends = parts.select("*", F.explode_outer(last).alias("last_turn"))
    target = F.element_at("turns", F.col("last_turn"))
    context = F.concat_ws("", F.slice("parts", 1, F.col("last_turn") - 1))
    built = ends.select("conversation", "last_turn", target.alias("target"), context.alias("context"))
    target = F.col("target")
    return built.select(
        "conversation",
        "last_turn",
        F.concat("context", _head(target), escape(target.text), F.lit(_END)).alias("formatted"),
        F.char_length(F.concat("context", _head(target))).alias("loss_start"),
        F.when(target.role == trained_role, F.char_length(escape(target.text))).otherwise(0).alias("loss_length"),
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, its turns and trained texts as the formatted examples hold them."""
    loss = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    talks = examples.groupBy("conversation").agg(
        F.max_by("formatted", "last_turn").alias("whole"),
        F.sort_array(F.collect_list(F.struct("last_turn", loss.alias("text")))).alias("trained"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"),
    )
    parts = F.slice(F.split("whole", r"<\|turn\|>"), 2, F.size(F.split("whole", r"<\|turn\|>")))
    pairs = F.transform(parts, lambda p: F.split(F.substring_index(p, _END, 1), r"<\|text\|>"))
    return talks.select(
        "conversation",
        F.transform(pairs, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text"))).alias(
            "turns"
        ),
        F.concat_ws("", "trained.text").alias("trained_text"),
        "formatted_chars",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return, per conversation, digests of what reads back from the output."""
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    return read_examples(format_examples(turns)).select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained_text").cast("long").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
