"""Run each operator on a full ``documents`` or ``embeddings`` table and return a compact result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.alignment import (
    COUNT_COLUMNS,
    PAIR_COLUMNS,
    align_tokens,
    with_link_support,
)
from closebook.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key_columns,
    text_or_empty,
)
from closebook.llm.decontamination import find_benchmark_items
from closebook.llm.hidden_markov import score_documents
from closebook.llm.near_duplicates import find_near_duplicate_groups
from closebook.llm.packing import (
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    estimate_group_count,
    pack_pieces,
)
from closebook.llm.pieces import chunk_documents
from closebook.llm.sharding import assign_shards, build_uniform_layout, assign_slots
from closebook.llm.suffix_arrays import remove_repeated_bytes
from closebook.llm.suffix_trees import remove_repeated_passages
from closebook.llm.token_counts import count_tokens
from closebook.llm.tokenizer_files import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    read_model,
    read_tokenizer,
)
from closebook.llm.top_k import top_inner_products
from closebook.llm.vectors import quantise_vector
from closebook.llm.whitening import fit_whitening, scaled_squared_distance, whiten
from closebook.sources.warehouse import read_table

NUM_SHARDS = 8
TOKEN_LIMIT = 2048


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after adding a ninth.

    Eight shards fill two regions. The ninth starts a third, so rows only move to the new shard.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_slots(assign_shards(docs, build_uniform_layout(NUM_SHARDS)))
    return assign_shards(sharded, build_uniform_layout(NUM_SHARDS + 1), "grown_shard")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination, with each document's item count, closest item and distance."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    leaks = matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.count_distinct("item_id").alias("n_items"),
        F.min(F.struct("distance", "item_id")).alias("closest"),
    )
    return (
        docs.select("doc_id", *document_key_columns())
        .join(leaks, DOCUMENT_KEY_COLUMNS, "left")
        .fillna(0, ["n_items"])
        .withColumn("contaminated", F.col("closest").isNotNull())
        .select(
            "doc_id", "contaminated", "n_items", "closest.item_id", "closest.distance"
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        docs, read_tokenizer(spark, BYTE_TOKENIZER_FILE), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksums, estimate_group_count(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a hidden Markov model, holding out one seventh from training."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_documents(read_table(spark, data_dir, "documents"), is_training)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every repeated 200-byte substring."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (four-word shingles) and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=4).drop(*DOCUMENT_KEY_COLUMNS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag those that exceed a 2048-token context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, read_tokenizer(spark, WORD_TOKENIZER_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after keeping only each 20-word passage's first occurrence."""
    single_spaced = F.trim(
        F.regexp_replace("kept", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def _read_quantised_embeddings(
    spark: SparkSession, data_dir: str, scale: int, offset: int
) -> DataFrame:
    quantised = quantise_vector(F.col("embedding"), scale, offset).alias("embedding")
    return read_table(spark, data_dir, "embeddings").select("vec_id", quantised)


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for every 50th ``vec_id``."""
    vectors = _read_quantised_embeddings(spark, data_dir, scale=256, offset=0)
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how frequent its links are."""
    tokenizers = read_tokenizer(spark, BYTE_TOKENIZER_FILE), read_model(
        spark, SENTENCEPIECE_MODEL_FILE
    )
    docs = read_table(spark, data_dir, "documents")
    aligned = align_tokens(docs, *tokenizers, [*COUNT_COLUMNS, "groups", *PAIR_COLUMNS])
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    with_support = with_link_support(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return with_support.select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quantised vector's top 16 whitened components as rows, with fit statistics."""
    vectors = _read_quantised_embeddings(spark, data_dir, scale=64, offset=1_000_000)
    model = fit_whitening(vectors)
    variance_ratios = F.lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    with_deviation = vectors.withColumn(
        "deviation", scaled_squared_distance(F.col("embedding"), model.centre)
    )
    coordinates = whiten(with_deviation, model).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return coordinates.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.centre.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(variance_ratios, "pos").alias("explained"),
        F.lit(float(model.identity_error)).alias("identity_error"),
    )
