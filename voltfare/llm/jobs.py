"""Jobs that apply the corpus operators to the tables in a data directory.

Each job processes a full table and returns one row per document, chunk or result. Texts and ids are
reported as digests so that runs can be compared without copying the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.llm import (
    bpe,
    chat,
    language,
    manifest_store,
    merkle,
    packing,
    prefix_trie,
    quality_classifier,
    quality_rules,
    search,
    shards,
    simhash,
    substrings,
    token_counts,
)
from voltfare.llm.id_digests import EMPTY_DIGEST, compute_id_digests
from voltfare.runtime import repartition_small_scan
from voltfare.sources import files
from voltfare.sources.folder import Folder

FOLDS = 5


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(Folder(spark, data_dir).path(name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_raw_table`, but repartition small tables to parallelize costly row work."""
    return repartition_small_scan(read_raw_table(spark, data_dir, name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are always held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse back and hash their turns and loss-masked text."""
    formatted = F.col("formatted")
    parsed = chat.format_turns(turns).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_masked_text(formatted, F.col("loss_spans")).alias("masked"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    digests = alias_columns(
        n_turns=F.size("turns").cast("bigint"),
        turns_sha256=F.sha2(F.array_join(lines, ""), 256),
        loss_chars=F.length("masked").cast("bigint"),
        loss_sha256=F.sha2("masked", 256),
    )
    return parsed.select("conv_id", *digests, "formatted_chars")


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss mask spans."""
    return chat.format_turns(read_raw_table(spark, data_dir, "conversations"))


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the exact ``k`` nearest neighbors of embeddings with ids divisible by ``query_every``.

    Components are quantized to ``floor(scale * x)`` so that scores are exact integers.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    is_finite = search.is_finite_vector(F.col("embedding"))
    vectors = embeddings.filter(is_finite).select(
        "vec_id", quantized.alias("embedding")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    settings: simhash.SimHashConfig = simhash.SimHashConfig(),
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), settings
    )
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "component_size")


def identify_languages(
    spark: SparkSession,
    data_dir: str,
    fusion: language.FusionConfig = language.FusionConfig(),
) -> DataFrame:
    """Predict the language of each web page and document, keyed by ``page_id`` or ``doc_id``.

    The text model is trained on the ``lang`` labels of documents outside the holdout set. Pages use
    their markup and URL as additional signals. Documents use only their source, so ``lang`` remains
    available for evaluation.
    """
    documents, pages = (
        read_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    model = language.fit_text_model(documents.filter(~is_held_out(F.col("doc_id"))))
    null_id = F.lit(None).cast("bigint")
    html = F.col("html")
    document_columns = alias_columns(
        key=F.struct("doc_id", null_id.alias("page_id")),
        text=F.col("text"),
        declared=F.lit(None).cast("string"),
        address=F.col("source"),
    )
    page_columns = alias_columns(
        key=F.struct(null_id.alias("doc_id"), "page_id"),
        text=language.extract_visible_text(html),
        declared=language.extract_declared_language(html),
        address=F.col("url"),
    )
    features = documents.select(*document_columns).unionByName(
        pages.select(*page_columns)
    )
    predictions = (
        language.predict_language(features, model, fusion)
        .select("key.*", "*")
        .drop("key")
    )
    return predictions.withColumn("held_out", is_held_out(F.col("doc_id")))


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    policy: quality_rules.QualityPolicy = quality_rules.QualityPolicy(),
) -> DataFrame:
    """Return each document's main counts, rule-based quality probability and filter decision."""
    results = quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents"), policy
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    settings: substrings.SubstringDedupConfig = substrings.SubstringDedupConfig(),
) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(normalized, 256).alias("kept_sha256")
    deduplicated = substrings.remove_repeated_spans(documents, settings)
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    sequences: packing.SequenceConfig = packing.SequenceConfig(),
) -> DataFrame:
    """Bin-pack document chunks into training sequences and return each chunk's position."""
    chunks = packing.tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), sequences
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(chunks, sequences.length)


def write_training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sequences: packing.SequenceConfig = packing.SequenceConfig(),
    sharding: shards.ShardingConfig = shards.ShardingConfig(),
) -> DataFrame:
    """Write all documents as binary token shards in shuffled order, and return their index."""
    documents = read_raw_table(spark, data_dir, "documents")
    return shards.write_shards(
        documents, out_dir, sequences, sharding, shards.file_order_key()
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    round_tripped = bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    digests = alias_columns(
        n_tokens=F.size("token_ids").cast("bigint"),
        ids_sha256=F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
        ),
        decoded_sha256=F.sha2("decoded", 256),
    )
    return round_tripped.select("doc_id", *digests)


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    max_documents: int = quality_classifier.MAX_DOCUMENTS,
) -> DataFrame:
    """Score each document with a classifier trained on ``labels.quality``.

    Training uses up to ``max_documents`` labeled documents outside the holdout set.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    labels = labels.selectExpr("doc_id", "quality AS label")
    model = quality_classifier.fit_classifier(documents, labels, max_documents)
    return quality_classifier.score_documents(documents, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("attention").alias("n_passages"),
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str = token_counts.DEFAULT_TOKENIZER_FILE,
    limit: int = packing.SequenceConfig.length,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_totals(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("source", "lang"),
    tokenizer_path: str = token_counts.DEFAULT_TOKENIZER_FILE,
    limit: int = packing.SequenceConfig.length,
) -> DataFrame:
    """Aggregate exact token counts per ``by`` group and count documents over ``limit`` tokens."""
    documents = read_table(spark, data_dir, "documents")
    metrics = alias_columns(
        n_documents=F.count("*"),
        n_bytes=F.sum("n_bytes"),
        n_tokens=F.sum("n_tokens"),
        bytes_per_token=F.try_divide(F.sum("n_bytes"), F.sum("n_tokens")),
        n_over_limit=F.count_if(F.col("n_tokens") > limit),
    )
    return (
        token_counts.count_tokens(documents, tokenizer_path, keys=by)
        .groupBy(*by)
        .agg(*metrics)
    )


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return one row per prefix trie node, with a digest of the conversation ids that end there.

    ``saved_tokens`` counts each code point as one token.
    """
    trie = prefix_trie.build_trie(turns, conversations)
    with_digests = trie.nodes.join(
        compute_id_digests(trie.ends, "node", "conv_id").hint("merge"), "node", "left"
    )
    return with_digests.selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_chars AS saved_tokens",
        f"coalesce(sha256, '{EMPTY_DIGEST}') AS ends_sha256",
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct prefix, the conversations that share it and the tokens saved."""
    return build_trie_report(read_raw_table(spark, data_dir, "conversations"))


def audit_texts(documents: DataFrame, candidate_col: str) -> DataFrame:
    """Build the manifest and verify each document with ``candidate_col`` in place of ``text``."""
    fields = [
        candidate_col if name == "text" else name for name in merkle.HASHED_FIELDS
    ]
    is_modified = ~F.col(candidate_col).eqNullSafe(F.col("text"))
    manifest = merkle.build_manifest(
        documents, other=F.when(is_modified, merkle.leaf_digest(fields))
    )
    digests = alias_columns(
        root=F.lit(manifest.root).cast("string"),
        proof_sha256=merkle.proof_digest(F.col("proof")),
    )
    verified = manifest.verify(F.coalesce("other", "leaf"))
    return verified.select(
        "doc_id", "leaf", "subroot", *digests, "folded_root", "verified"
    )


def write_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Merkle proof for each document, and return each source's subroot with the root.

    Overwrites ``manifest_leaves`` and then ``manifest_sources``.
    """
    manifest = merkle.build_manifest(read_table(spark, data_dir, "documents"))
    return manifest_store.write(Folder(spark, out_dir), manifest).drop("proof")


def verify_manifest(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Classify each document as intact, changed, added or missing relative to the manifest.

    The manifest is read from ``manifest_dir`` (default: ``data_dir``) and must hash to ``root``.
    """
    expected = manifest_store.read_verified_leaves(
        Folder(spark, manifest_dir or data_dir), root
    )
    actual = merkle.compute_leaves(read_table(spark, data_dir, "documents"))
    return manifest_store.diff_leaves(expected, actual)


def extend_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    manifest_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write a new manifest by upserting a batch of documents, hashing only the incoming texts.

    Documents in ``data_dir`` replace those with the same id. The base manifest is read and verified
    as in :func:`verify_manifest`. It is never modified, so ``out_dir`` must be a different path.
    """
    base_folder = Folder(spark, manifest_dir or data_dir)
    out_folder = Folder(spark, out_dir)
    if files.qualify_path(spark, base_folder.root) == files.qualify_path(
        spark, out_folder.root
    ):
        raise ValueError("the extended manifest needs a folder of its own")
    new_leaves = merkle.compute_leaves(read_table(spark, data_dir, "documents"))
    leaves = manifest_store.merge(
        manifest_store.read_verified_leaves(base_folder, root), new_leaves
    )
    return manifest_store.write(
        out_folder, merkle.build_manifest_from_leaves(leaves)
    ).drop("proof")
