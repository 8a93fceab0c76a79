"""Convert reply trees into training conversations using only DataFrame functions.

Each turn uses the template ``<turn>role<text>text</turn>``. Inside a role or text, these three
control tags are escaped by adding a backslash after the ``<``, even if backslashes are already
present. This prevents a message from injecting a turn, is reversible, and leaves all other text
unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.expressions import let
from auditlake.workspace import Scratch, materialize_with_metric

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>"
_CONTROL_TAG_SUFFIX = r"(\\*+(?:turn|text|/turn)>)"
_BRANCH_KEY = ["conv_id", "branch"]


def turns_to_reply_tree(conversations: DataFrame) -> DataFrame:
    """Convert linear conversations to reply trees where each message's parent is the previous turn.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``. All rows are kept. Null turns sort first,
    and ties are broken by role and text.
    """
    position = F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    )
    numbered = conversations.select(
        "conv_id", position.alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)}
    )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree as one conversation each.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by mean score, then length, then smallest leaf id. Output columns:
    ``conv_id``, ``branch`` (1-based), ``score``, ``n_turns``, ``formatted`` and ``loss_spans``,
    the UTF-8 byte ``start`` and ``length`` of each text written by ``loss_role``.

    A null role or text is treated as empty, a null or NaN score as 0, and a null ``conv_id`` as
    its own tree. A message with a null or missing parent is a root; messages in a cycle and their
    descendants are dropped. Rows with the same ids are deduplicated, keeping the highest score.
    Other columns are ignored, and empty input gives empty output. Only selected paths are
    collected into a single task, because each becomes one row. Text is never truncated.
    """
    spark = messages.sparkSession
    scratch = Scratch(spark, "reply-trees")
    messages = scratch.store(_deduplicate_messages(messages))
    path_totals, ancestor_tables = _build_ancestor_tables(messages, scratch)
    parents = messages.select(F.col("parent").alias("node")).dropna().distinct()
    mean_score = F.col("total") / F.col("n_turns")
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        mean_score.desc(), F.desc("n_turns"), "node"
    )
    leaves = (
        path_totals.join(parents, "node", "anti")
        .select(
            "node",
            mean_score.alias("score"),
            F.row_number().over(rank_window).alias("branch"),
        )
        .filter(F.col("branch") <= branches)
    )
    turns = _expand_leaf_paths(leaves, ancestor_tables).join(
        messages.select("node", "role", "text"), "node"
    )
    formatted = _format_branches(
        turns.withColumn("conv_id", F.col("node.conv_id")), loss_role
    )
    conversations = Scratch(spark, "conversations").store(formatted)
    scratch.release_all()
    return conversations


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        return let(
            F.split(turn, f"{_OPEN}|{_TEXT}"),
            lambda parts: F.struct(
                unescape(parts[1]).alias("role"), unescape(parts[2]).alias("text")
            ),
        )

    return F.transform(
        F.filter(F.split(formatted, _CLOSE), lambda turn: turn != ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""

    def extract_spans(content: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: unescape(
                F.substring(content, span.start + 1, span.length).cast("string")
            ),
        )

    return let(formatted.cast("binary"), extract_spans)


def escape(text: Column) -> Column:
    """Escape the template's control tags in ``text``."""
    return F.regexp_replace(text, f"<{_CONTROL_TAG_SUFFIX}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"<\\{_CONTROL_TAG_SUFFIX}", "<$1")


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the highest-scoring row per ``node``. Keys are structs so that equality is null-safe."""
    parent_id = F.col("parent_id").cast(messages.schema["message_id"].dataType)
    parent = F.when(
        parent_id.isNotNull(), F.struct("conv_id", parent_id.alias("message_id"))
    )
    content = F.struct(
        F.coalesce(
            F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
        parent.alias("parent"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    by_node = messages.groupBy(F.struct("conv_id", "message_id").alias("node"))
    return by_node.agg(F.max(content).alias("content")).select("node", "content.*")


def _build_ancestor_tables(
    messages: DataFrame, scratch: Scratch
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's ``n_turns`` and ``total`` score from its root, plus ancestor tables.

    Table k maps each node to its 2^k-th ancestor, ``jump``. Each self-join doubles the distance
    (pointer jumping), so the number of joins is logarithmic in the length of the longest path.
    """
    has_ancestor = F.col("jump").isNotNull()
    pointers = messages.select(
        "node",
        F.col("parent").alias("jump"),
        F.lit(1).cast("long").alias("n_turns"),
        F.col("score").alias("total"),
    )
    resolved = []
    ancestor_tables = []
    prev_n_pending = None
    while True:
        pointers, n_pending = materialize_with_metric(
            scratch.store, pointers, F.count_if(has_ancestor)
        )
        resolved.append(pointers.filter(~has_ancestor))
        if n_pending in (0, prev_n_pending):
            return reduce(DataFrame.union, resolved).drop("jump"), ancestor_tables
        prev_n_pending = n_pending
        pending = pointers.filter(has_ancestor)
        ancestor_tables.append(pending.select("node", "jump"))
        ancestors = reduce(DataFrame.union, [*resolved, pending]).toDF(
            "jump", "next", "more", "gain"
        )
        pointers = pending.join(ancestors, "jump", "left").select(
            "node",
            F.col("next").alias("jump"),
            (F.col("n_turns") + F.coalesce("more", F.lit(0))).alias("n_turns"),
            (F.col("total") + F.coalesce("gain", F.lit(0.0))).alias("total"),
        )


def _expand_leaf_paths(
    leaves: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Expand each leaf to every ``node`` on its path with its ``height``, longest jumps first."""
    paths = leaves.withColumn("height", F.lit(0).cast("long"))
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        ancestor_height = (F.col("height") + (1 << level)).alias("height")
        node_and_ancestor = F.array(
            F.struct("node", "height"),
            F.struct(F.col("jump").alias("node"), ancestor_height),
        )
        paths = (
            paths.join(ancestors, "node", "left")
            .select("branch", "score", F.inline(node_and_ancestor))
            .filter(F.col("node").isNotNull())
        )
    return paths


def _format_branches(turns: DataFrame, loss_role: str) -> DataFrame:
    text = escape(F.col("text"))
    turn = F.concat(
        F.lit(_OPEN), escape(F.col("role")), F.lit(_TEXT), text, F.lit(_CLOSE)
    )
    path_window = Window.partitionBy(*_BRANCH_KEY).orderBy(F.desc("height"))
    turns_with_offsets = (
        turns.withColumns({"turn": turn, "length": F.octet_length(text)})
        .drop("text")
        .withColumn("end", F.sum(F.octet_length("turn")).over(path_window).cast("int"))
    )

    start = (F.col("end") - len(_CLOSE) - F.col("length")).alias("start")
    span = F.when(F.col("role") == loss_role, F.struct(start, "length"))
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", "turn")))
    return turns_with_offsets.groupBy(*_BRANCH_KEY).agg(
        F.max("score").alias("score"),
        F.count("*").alias("n_turns"),
        F.array_join(sorted_turns["turn"], "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )
