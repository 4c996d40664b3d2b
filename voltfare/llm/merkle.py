"""Build a Merkle manifest of a corpus: one root digest and an inclusion proof for each document.

Each source has a tree over its documents in id order, and a top tree combines the sources'
subroots. A node is the SHA-256 of its children's concatenated lowercase hex digests. Given the
root, a single document can be verified from its proof without access to any other document.

Texts are hashed before any shuffle. Leaf positions come from :mod:`voltfare.llm.bitmap_rank`, and
each level is one aggregation of at most ``fanout`` nodes into their parent's slots. One shuffle
co-locates a block of adjacent nodes for several levels, so three shuffles reduce 68 billion leaves.
Proofs are propagated top-down block by block, and leaf proofs are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.llm.bitmap_rank import rank_rows
from voltfare.operators.ordering import number_rows
from voltfare.runtime import materialize
from voltfare.sources.folder import materialize_to_scratch

# Columns covered by a leaf digest, in hashing order.
HASHED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16

# Maximum levels per block and nodes per block level. The node limit is exceeded only if the
# fanout itself is larger.
BLOCK_LEVELS = 3
BLOCK_NODES = 4096

# The only per-document columns needed to build the tree.
LEAF_COLUMNS = ("doc_id", "source", "leaf")

_EMPTY_PROOF_SQL = (
    "CAST(array() AS array<struct<before: string, after: string>>) AS proof"
)


def leaf_digest(fields: Sequence[str] = HASHED_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 length>:<value>``, or ``-`` if it is null."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        length = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(length, F.lit(":"), value), F.lit("-"))

    return _sha256_hex(F.concat(*map(encode_field, fields)))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. It equals the manifest's only if both are valid."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, siblings: _sha256_hex(
            F.concat(siblings.before, node, siblings.after)
        ),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered bottom-up and left to right."""
    return _sha256_hex(
        F.array_join(
            F.transform(
                proof, lambda siblings: F.concat(siblings.before, siblings.after)
            ),
            "",
        )
    )


class MerkleForest:
    """A set of Merkle trees, built in multi-level tiers and materialized in the shared folder.

    A tier has one row per block: the block's top node, with its descendants in nested ``slots``.
    A tree reduced to one node is promoted without rehashing, so all trees end in the last tier.

    Args:
        leaves_df: Rows with a non-null ``tree``, their ``position`` in it, the tree's ``size``,
            their ``digest`` and a ``payload`` of any type.
        max_tree_size: The largest ``size``.
        fanout: Children per node. A level's last sibling group is hashed even if it has one node.
    """

    def __init__(self, leaves_df: DataFrame, max_tree_size: int, fanout: int) -> None:
        self._fanout = fanout
        self._tiers = []
        self._tops = leaves_df
        height = next(n for n in count(1) if fanout**n >= max_tree_size)
        levels_per_tier = min(
            BLOCK_LEVELS, next(n for n in count(1) if fanout ** (n + 1) > BLOCK_NODES)
        )
        for start_level in range(0, height, levels_per_tier):
            num_levels = min(levels_per_tier, height - start_level)
            blocks_df = materialize(self._blocks(self._tops, num_levels))
            self._tiers.append((blocks_df, num_levels))
            self._tops = blocks_df.drop("slots")

    def roots(self) -> DataFrame:
        """Return the root ``digest`` of each ``tree``. A single leaf is its own root."""
        return self._tops.select("tree", "digest")

    def proofs(self, root_proofs_df: DataFrame | None = None) -> DataFrame:
        """Return each leaf's ``position``, ``digest``, ``payload``, ``proof`` and root (``top``).

        ``root_proofs_df`` supplies each ``tree``'s ``top`` and the ``proof`` that continues from
        there. If it is omitted, proofs end at the tree's own root.
        """
        join_keys = ["tree", "position"]
        proofs_df = (
            None
            if root_proofs_df is None
            else root_proofs_df.withColumn("position", F.lit(0).cast("bigint"))
        )
        for blocks_df, num_levels in reversed(self._tiers):
            if proofs_df is None:
                proofs_df = blocks_df.selectExpr("*", "digest AS top", _EMPTY_PROOF_SQL)
            else:
                proofs_df = blocks_df.join(
                    proofs_df.select(*join_keys, "top", "proof").hint("merge"),
                    join_keys,
                )
            for _ in range(num_levels):
                proofs_df = self._descend(proofs_df)
        return proofs_df

    def _blocks(self, nodes_df: DataFrame, num_levels: int) -> DataFrame:
        """Aggregate nodes up by ``num_levels`` levels. Only the first grouping needs a shuffle."""
        block = F.expr(f"position DIV {self._fanout**num_levels}")
        nodes_df = nodes_df.withColumn("block", block).repartition("tree", "block")
        for _ in range(num_levels):
            nodes_df = self._slot_arrays(nodes_df)
        return nodes_df.drop("block")

    def _slot_arrays(self, nodes_df: DataFrame) -> DataFrame:
        """Build the parent level of ``nodes_df``, with each parent's children in ``slots``."""
        child = F.struct(
            *(n for n in ("digest", "payload", "slots") if n in nodes_df.columns)
        )
        slot = (F.col("position") % self._fanout).cast("int")
        parent_position = F.expr(f"position DIV {self._fanout}").alias("position")
        children_by_slot = F.map_from_entries(
            F.collect_list(F.struct(slot, child))
        ).alias("slots")
        ordered_children = F.transform(
            F.map_keys("slots"), lambda _, index: F.col("slots")[index]
        )
        parents_df = nodes_df.groupBy("tree", "block", "size", parent_position).agg(
            children_by_slot
        )
        child_digests = F.array_join("slots.digest", "")
        parent_cols = {
            "digest": F.when(F.col("size") > 1, _sha256_hex(child_digests)).otherwise(
                child_digests
            ),
            "size": F.expr(f"(size + {self._fanout - 1}) DIV {self._fanout}"),
        }
        return parents_df.withColumn("slots", ordered_children).withColumns(parent_cols)

    def _descend(self, parents_df: DataFrame) -> DataFrame:
        """Explode parents into children, prepending each child's siblings to the parent's proof."""
        with_digests_df = parents_df.withColumn("run", F.col("slots.digest"))
        children_df = with_digests_df.select(
            "*", F.posexplode("slots").alias("slot", "child")
        )
        sibling_cols = alias_columns(
            before=F.array_join(F.slice("run", 1, F.col("slot")), ""),
            after=F.array_join(F.slice("run", F.col("slot") + 2, self._fanout), ""),
        )
        was_promoted = F.col("digest") == F.col("child.digest")
        extended_proof = F.concat(F.array(F.struct(*sibling_cols)), "proof")
        child_cols = alias_columns(
            position=F.col("position") * self._fanout + F.col("slot"),
            proof=F.when(was_promoted, F.col("proof")).otherwise(extended_proof),
        )
        return children_df.select("tree", "child.*", "top", *child_cols)


@dataclass(frozen=True)
class Manifest:
    """The Merkle tree of a corpus.

    Attributes:
        root: The digest of the whole corpus, or None if it is empty.
        sources: Each ``source`` with its ``subroot`` and the ``proof`` from there to the root.
        leaves: Each row's ``doc_id``, ``source``, zero-based ``position`` in the source, ``leaf``,
            ``subroot`` and ``proof``. A proof has one entry per level, from the leaf up, with the
            concatenated sibling digests ``before`` and ``after`` the node.
    """

    root: str | None
    sources: DataFrame
    leaves: DataFrame

    def verify(self, leaf: Column) -> DataFrame:
        """Check ``leaf`` against each proof in ``leaves``, adding ``folded_root`` and ``verified``."""
        with_root_df = self.leaves.withColumn(
            "folded_root", compute_root_from_proof(leaf, F.col("proof"))
        )
        return with_root_df.withColumn(
            "verified", F.col("folded_root") == F.lit(self.root)
        )


def build_manifest(
    documents: DataFrame, fanout: int = FANOUT, **extra_cols: Column
) -> Manifest:
    """Build a manifest with one leaf per row, in ascending ``doc_id`` order within each source.

    Sources are sorted by their UTF-8 bytes, nulls first. Null and empty fields hash differently,
    and texts are hashed in full. Null ids sort first, ties on id are broken by digest, and each
    duplicate row gets its own leaf. The root therefore depends only on the rows'
    :data:`HASHED_FIELDS`; other columns are ignored. Empty input yields no root and no leaves.

    Args:
        documents: Rows with the :data:`HASHED_FIELDS`; ``doc_id`` is an integer.
        fanout: Children per node, at least 2.
        extra_cols: Small per-document expressions to return with each leaf.
    """
    return build_manifest_from_leaves(compute_leaves(documents, **extra_cols), fanout)


def compute_leaves(documents: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return each row's :data:`LEAF_COLUMNS` and ``extra_cols``. Only this step reads the text."""
    return documents.select(
        "doc_id", "source", *alias_columns(leaf=leaf_digest(), **extra_cols)
    )


def build_manifest_from_leaves(leaves_df: DataFrame, fanout: int = FANOUT) -> Manifest:
    """Build a manifest from the output of :func:`compute_leaves`, passing extra columns through."""
    if fanout < 2:
        raise ValueError("a node needs at least two children")
    payload = F.struct(*leaves_df.drop("source", "leaf").columns)
    hashed_df = leaves_df.select(
        "doc_id", "source", *alias_columns(digest=F.col("leaf"), payload=payload)
    )
    ranked_df = rank_rows(
        materialize_to_scratch(hashed_df), "source", "doc_id", ["digest"]
    )
    nodes_df = materialize_to_scratch(
        ranked_df.withColumn("tree", F.struct("source")).drop("doc_id", "source")
    )
    max_tree_size, num_sources = nodes_df.agg(
        F.max("size"), F.count_if(F.col("position") == 0)
    ).first()
    source_forest = MerkleForest(nodes_df, max_tree_size or 0, fanout)

    subroots_df = number_rows(source_forest.roots(), "number", ["tree"])
    corpus_tree_cols = alias_columns(
        tree=F.lit(0),
        position=F.col("number") - 1,
        size=F.lit(num_sources).cast("bigint"),
        payload=F.col("tree"),
    )
    corpus_tree = MerkleForest(
        subroots_df.select("digest", *corpus_tree_cols), num_sources, fanout
    )
    source_proofs_df = materialize(
        corpus_tree.proofs().selectExpr("payload AS tree", "digest AS top", "proof")
    )
    leaf_proofs_df = source_forest.proofs(source_proofs_df).selectExpr(
        "payload.*",
        "tree.source",
        "position",
        "digest AS leaf",
        "top AS subroot",
        "proof",
    )
    return Manifest(
        next((row.digest for row in corpus_tree.roots().collect()), None),
        source_proofs_df.selectExpr("tree.source", "top AS subroot", "proof"),
        leaf_proofs_df,
    )


def _sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)
