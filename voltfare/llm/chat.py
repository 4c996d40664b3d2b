"""Format reply trees as training conversations with a loss mask, using only DataFrame functions.

Paths are computed from ids and scores alone by pointer doubling: each self-join doubles the
distance to the known ancestor, so depth ``d`` takes ``log2(d)`` joins and no tree is collected into
a single task. Texts are then shuffled once to co-locate them with the selected paths.

A turn is formatted as ``<turn>ROLE<says>TEXT</turn>`` followed by a newline. If a role or text
contains one of these markers, with any number of backslashes after its ``<``, it is escaped with
one more backslash. Other text is unchanged, and :func:`parse_turns` restores the original exactly.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.llm.rows import broadcast_if_small
from voltfare.operators.ordering import sum_before
from voltfare.runtime import materialize

OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"
TRAINED_ROLES = ("assistant",)
_MARKER_TAIL = r"(\\*(?:/?turn|says)>)"

# Conversations with more rows than this are pruned to their selected paths before repartitioning.
GATHERED_ROWS = 10_000


def escape(text: Column) -> Column:
    """Escape any turn markers in ``text``."""
    return F.regexp_replace(text, "<" + _MARKER_TAIL, r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\" + _MARKER_TAIL, "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, SAYS, 1), F.lit(len(OPEN) + 1))
        text = F.substring_index(turn, SAYS, -1)
        return F.struct(*alias_columns(role=unescape(role), text=unescape(text)))

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by the loss mask, concatenated without separators.

    Indexing a code point in UTF-8 requires a scan from the start of the string. Spans are instead
    sliced from a single fixed-width UTF-32 copy, which keeps the runtime linear in the text length.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substr(utf32, 4 * span.start + 1, 4 * span.length)
        return unescape(F.decode(F.concat(F.lit(BOM_UTF32_BE), span_bytes), "UTF-32"))

    def concat_spans(utf32: Column) -> Column:
        return F.array_join(
            F.transform(loss_spans, lambda span: extract_span(utf32, span)), ""
        )

    return F.transform(F.array(F.encode(formatted, "UTF-32")), concat_spans)[0]


def format_reply_trees(
    messages: DataFrame, branches: int = 1, trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation.

    Paths are ranked by mean message score, with ties broken by longer path and then smaller leaf
    id. Null and NaN scores are treated as 0, and null roles and texts as empty strings. A message
    whose parent is null or missing is a root. Messages in a reply cycle and their descendants are
    excluded. Rows are deduplicated on ``message_id`` (including null), keeping the highest score.
    Rows with a null ``conv_id`` form one conversation. Texts are never truncated, other columns are
    ignored, and empty input yields no rows.

    Args:
        messages: ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
        branches: Number of paths to format per conversation.
        trained_roles: Roles whose texts are covered by the loss mask.

    Returns:
        ``conv_id``, ``branch`` (1-based), ``leaf_id``, ``score``, ``n_turns``, ``formatted`` and
        ``loss_spans``, a list of 0-based ``(start, length)`` spans in code points of ``formatted``.
    """
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    candidate = F.struct(score.alias("score"), "parent_id", _content_key())
    edges = messages.groupBy("conv_id", "message_id").agg(
        F.max(candidate).alias("best")
    )
    edges = edges.select("conv_id", "message_id", "best.*")
    return _render_paths(_select_best_paths(edges, branches), messages, trained_roles)


def format_turns(
    turns: DataFrame, trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Format linear conversations by treating each row as a reply to the previous one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Every row is a turn, including
    duplicates. Null turn numbers sort last, and ties are broken deterministically by content hash.
    Otherwise behaves like :func:`format_reply_trees`.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "content"
    )
    edges = turns.select("conv_id", "turn", _content_key())
    edges = edges.withColumn("message_id", F.row_number().over(turn_window))
    edges = edges.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )
    return _render_paths(_select_best_paths(edges, 1), turns, trained_roles)


def _coalesce_to_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _content_key() -> Column:
    digest = F.unhex(
        F.md5(F.concat(F.md5(_coalesce_to_empty("role")), _coalesce_to_empty("text")))
    )
    return F.struct("conv_id", digest.alias("digest")).alias("content")


def _node_key(id_col: str) -> Column:
    return F.struct("conv_id", F.col(id_col).alias("id"))


def _build_ancestor_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build one ancestor table per pointer-doubling level.

    Level ``k`` holds the ``depth`` and score ``total`` of up to ``2 ** k`` messages from each node
    toward its root. ``above`` is the next ancestor, or null once the root is included, in which
    case the node is omitted from later levels.
    """
    base_level = nodes.select(
        "node", "above", F.lit(1).alias("depth"), F.col("score").alias("total")
    )
    levels = [base_level]
    resolved = base_level.filter("above IS NULL")
    prev_count = None
    while True:
        unresolved = levels[-1].filter("above IS NOT NULL")
        count = unresolved.count()
        if count in (
            0,
            prev_count,
        ):  # No progress means the remaining nodes lead into a cycle.
            return levels
        ancestors = unresolved.unionByName(resolved).toDF(
            "above", "next", "more_depth", "more_total"
        )
        next_level = unresolved.join(ancestors, "above", "left").selectExpr(
            "node",
            "next AS above",
            "depth + coalesce(more_depth, 0) AS depth",
            "total + coalesce(more_total, 0) AS total",
        )
        levels.append(materialize(next_level))
        resolved = resolved.unionByName(levels[-1].filter("above IS NULL"))
        prev_count = count


def _select_best_paths(edges: DataFrame, branches: int) -> DataFrame:
    """Return a row per message of each top path, with its position (``place``) and content key."""
    parent = F.when(F.col("parent_id").isNotNull(), _node_key("parent_id"))
    node = _node_key("message_id")
    nodes = materialize(
        edges.select(*alias_columns(node=node, above=parent), "score", "content")
    )
    levels = _build_ancestor_levels(nodes)

    resolved = reduce(DataFrame.unionByName, levels).filter("above IS NULL")
    parents = nodes.selectExpr("above AS node").distinct()
    leaves = nodes.select("node").join(parents, "node", "anti").join(resolved, "node")
    leaves = leaves.selectExpr(
        "*", "node.conv_id", "node.id AS leaf_id", "total / depth AS score"
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("depth"), "leaf_id"
    )
    ranked = leaves.withColumn("branch", F.row_number().over(rank_window))
    members = ranked.filter(F.col("branch") <= branches).selectExpr(
        "struct(conv_id, branch, leaf_id, score) AS path", "node", "depth AS place"
    )

    # Each distance from the leaf is a unique sum of powers of two, so no ancestor is duplicated.
    for power, level in reversed(list(enumerate(levels[:-1]))):
        jumps = level.filter("above IS NOT NULL").select("node", "above")
        ancestor = F.struct(
            *alias_columns(node=F.col("above"), place=F.col("place") - 2**power)
        )
        exploded = F.inline(F.array(F.struct("node", "place"), ancestor))
        members = (
            members.join(jumps, "node", "left")
            .select("path", exploded)
            .filter("node IS NOT NULL")
        )
    return members.join(nodes, "node").select("path.*", "place", "content")


def _contents(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Return the role and text (``said``) by content key, pruning unused rows of large trees."""
    conv_key = F.struct("conv_id")
    payload = F.struct(
        *alias_columns(role=_coalesce_to_empty("role"), text=_coalesce_to_empty("text"))
    ).alias("said")
    contents = messages.select("conv_id", _content_key(), payload)
    row_counts = messages.groupBy(conv_key.alias("large")).count()
    large_convs = materialize(
        row_counts.filter(F.col("count") > GATHERED_ROWS).select("large")
    )
    if not (count := large_convs.count()):
        return contents
    large_convs = broadcast_if_small(large_convs, count)
    is_large = conv_key == F.col("large")
    deduplicated = contents.join(large_convs, is_large, "semi").dropDuplicates(
        ["content"]
    )
    pruned = deduplicated.join(members, "content", "semi")
    return contents.join(large_convs, is_large, "anti").unionByName(pruned)


def _render_paths(
    members: DataFrame, messages: DataFrame, trained_roles: Sequence[str]
) -> DataFrame:
    # Repartition once so the text lookup, running offsets and final aggregation share one shuffle.
    contents = _contents(messages, members)
    combined = members.unionByName(contents, allowMissingColumns=True).repartition(
        "conv_id"
    )
    payload = F.first("said", ignorenulls=True).over(
        Window.partitionBy("conv_id", "content")
    )
    turn_columns = {
        "head": F.concat(F.lit(OPEN), escape(F.col("said.role")), F.lit(SAYS)),
        "body": escape(F.col("said.text")),
        "trained": F.col("said.role").isin(*trained_roles),
    }
    turns = (
        combined.withColumn("said", payload)
        .filter("place IS NOT NULL")
        .withColumns(turn_columns)
    )

    turn_length = F.length("head") + F.length("body") + len(CLOSE)
    offset = sum_before(
        turn_length, Window.partitionBy("conv_id", "branch").orderBy("place")
    )
    span = F.struct(
        *alias_columns(
            start=(offset + F.length("head")).cast("int"), length=F.length("body")
        )
    )
    rendered_turn = F.struct(
        "place", F.concat("head", "body", F.lit(CLOSE)).alias("turn")
    )
    aggregations = alias_columns(
        n_turns=F.count("*"),
        formatted=F.array_join(F.sort_array(F.collect_list(rendered_turn)).turn, ""),
        loss_spans=F.sort_array(F.collect_list("span")),
    )
    with_spans = turns.withColumn("span", F.when(F.col("trained"), span))
    return with_spans.groupBy("conv_id", "branch", "leaf_id", "score").agg(
        *aggregations
    )
