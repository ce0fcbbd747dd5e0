"""Convert reply trees to training conversations by enumerating, ranking and formatting branches.

A *message* has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Ids
need to be unique only within their conversation. Other columns are ignored.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.llm.batches import sanitize_text
from callsift.operators.ranking import top_k_per_group
from callsift.session import register_pickle_by_value
from callsift.sources.scratch import ScratchSteps, materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Escape sequences for the special token prefix, newlines in a role, and the escape character.
ESCAPES = {"<|": "&lt;|", "\n": "&#10;", "&": "&amp;"}


def link_turns(turns: DataFrame) -> DataFrame:
    """Build messages from a flat log of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row's parent is the preceding row. Null turns sort last, ties are broken by role and then
    text, and duplicate rows are kept.
    """
    window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    position = F.row_number().over(window)
    return turns.select(
        "conv_id",
        position.alias("message_id"),
        F.when(position > 1, position - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )


def select_top_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Select the messages on the top ``branches`` root-to-leaf paths of each conversation.

    Returns ``conv_id``, ``leaf_id``, ``rank``, ``branch_score``, ``position`` (0 at the root),
    ``role`` and ``text``. A branch's score is the mean of its message scores, ignoring null and NaN.
    Unscored branches rank last, and ties go to the longer branch and then to the smaller leaf id.

    A message whose parent is null or missing is a root. Messages in or below a cycle have no root
    and are dropped, as are those with a null conversation or message id. Duplicate ids are resolved
    by keeping the highest-scoring message. Empty input produces empty output.
    """
    score = F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")
    keyed = messages.select("conv_id", "message_id", "parent_id", "role", "text", score)
    keyed = keyed.dropna(subset=["conv_id", "message_id"])
    dedup_order = [F.desc_nulls_last("score"), "parent_id", "role", "text"]
    deduplicated = top_k_per_group(
        keyed, ["conv_id", "message_id"], dedup_order, 1
    ).drop("rank")
    messages = materialize(deduplicated, "messages")

    message_keys = ["conv_id", "message_id"]
    leaf_keys = ["conv_id", "leaf_id"]
    parents = messages.select("conv_id", F.col("message_id").alias("parent_id"))
    replies = messages.join(parents, ["conv_id", "parent_id"], "left_semi")
    replies = materialize(replies.select(*message_keys, "parent_id"), "replies")
    paths = _find_ancestor_paths(messages.select(message_keys), replies)

    scored = messages.select(*message_keys, "score").join(replies, message_keys, "left")
    branch_stats = (
        paths.join(scored, message_keys)
        .groupBy(leaf_keys)
        .agg(
            # Decimal sums are order-independent, which keeps tie-breaking deterministic.
            F.avg(F.col("score").try_cast("decimal(27,9)"))
            .cast("double")
            .alias("branch_score"),
            F.max(F.when(F.col("parent_id").isNull(), F.col("steps"))).alias("depth"),
        )
    )
    rank_order = [F.desc_nulls_last("branch_score"), F.desc("depth"), "leaf_id"]
    top_branches = top_k_per_group(
        branch_stats.dropna(subset="depth"), ["conv_id"], rank_order, branches
    )
    position = (F.col("depth") - F.col("steps")).alias("position")
    return (
        paths.join(materialize(top_branches, "branches"), leaf_keys)
        .join(messages, message_keys)
        .select(*leaf_keys, "rank", "branch_score", position, "role", "text")
    )


def format_branches(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render each branch from :func:`select_top_branches` as ``formatted`` and ``loss_spans``.

    A turn is :data:`TURN_START`, the role, a newline, the text and :data:`TURN_END`. Null roles and
    texts become empty strings, and both are escaped to prevent special token injection.
    ``loss_spans`` holds the ``start`` and exclusive ``end``, in code points, of each
    ``trained_role`` text.

    Each branch is aggregated into a single value, so it must fit in one task's memory.
    """
    branch_cols = ["conv_id", "leaf_id", "rank", "branch_score"]
    role = F.replace(_escape(sanitize_text("role")), F.lit("\n"), F.lit(ESCAPES["\n"]))
    text = _escape(sanitize_text("text"))
    rendered_turns = turns.select(
        *branch_cols,
        "position",
        F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END)).alias(
            "piece"
        ),
        F.when(F.col("role") == trained_role, F.length(text)).alias("trained_chars"),
    )
    running_window = Window.partitionBy("conv_id", "leaf_id").orderBy("position")
    end = F.sum(F.length("piece")).over(running_window) - len(TURN_END)
    span = F.struct((end - F.col("trained_chars")).alias("start"), end.alias("end"))
    with_spans = rendered_turns.withColumn(
        "span", F.when(F.col("trained_chars").isNotNull(), span)
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "piece")))
    return with_spans.groupBy(branch_cols).agg(
        F.array_join(sorted_turns["piece"], "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract the unescaped texts covered by the loss mask."""

    # Spark locates a code point by scanning from the start, which is quadratic over many spans.
    def extract_spans(texts: pd.Series, masks: pd.Series) -> pd.Series:
        substrings = [
            [text[s["start"] : s["end"]] for s in spans]
            for text, spans in zip(texts, masks)
        ]
        return pd.Series(substrings, dtype=object)

    register_pickle_by_value()
    return F.transform(
        F.pandas_udf(extract_spans, "array<string>")(formatted, loss_spans), _unescape
    )


def _find_ancestor_paths(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``leaf_id``, ``message_id`` and ``steps`` for each leaf-ancestor pair.

    Uses pointer jumping: ``jumps`` maps a message to its ancestor ``stride`` steps up. Joining it
    to the paths doubles their length, and a self-join doubles the stride, so a depth of n takes
    log n joins. Only ids are joined, and each iteration is materialized.
    """
    parents = replies.select("conv_id", F.col("parent_id").alias("message_id"))
    leaves = messages.join(parents, ["conv_id", "message_id"], "left_anti")
    initial_paths = leaves.selectExpr(
        "conv_id", "message_id AS origin", "message_id", "0L AS steps"
    )
    # Paths and jumps share a table so that one join extends both. Jumps have null steps.
    paths = initial_paths.union(
        replies.select("conv_id", "message_id", "parent_id", F.lit(None))
    )
    is_jump = F.col("steps").isNull()
    max_replies = replies.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0

    scratch = ScratchSteps(messages.sparkSession)
    stride = 1
    # Once the stride exceeds the size of every tree, any remaining jumps come from cycles.
    while stride <= max_replies and not paths.where(is_jump).isEmpty():
        jumps = (
            paths.where(is_jump).drop("steps").toDF("conv_id", "message_id", "ancestor")
        )
        extended = paths.join(jumps, ["conv_id", "message_id"])
        extended = extended.select(
            "conv_id", "origin", "ancestor", F.col("steps") + stride
        )
        with scratch.step():
            paths = materialize(paths.where(~is_jump).union(extended), "walks")
        stride *= 2
    return paths.where(~is_jump).withColumnRenamed("origin", "leaf_id")


def _escape(text: Column) -> Column:
    # Escape an ampersand only if it would be parsed as the start of an escape sequence.
    ambiguous_pattern = (
        "&(?=" + "|".join(re.escape(escaped[1:]) for escaped in ESCAPES.values()) + ")"
    )
    ampersands_escaped = F.regexp_replace(text, ambiguous_pattern, ESCAPES["&"])
    return F.replace(ampersands_escaped, F.lit("<|"), F.lit(ESCAPES["<|"]))


def _unescape(text: Column) -> Column:
    for raw, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text
