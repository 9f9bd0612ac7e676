"""Queries that run each corpus operator with production settings on a data directory's tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    forall,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from holdfast.llm.decontamination import find_contamination
from holdfast.llm.encoding import tokenizer_file
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.line_dedup import remove_repeated_text
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality import score_quality
from holdfast.llm.simhash import find_near_duplicate_groups
from holdfast.llm.token_store import TokenStore
from holdfast.llm.top_k import exact_top_k
from holdfast.llm.toxicity import score_toxicity
from holdfast.scratch import create_scratch_folder
from holdfast.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels from training."""
    is_held_out = in_fold(1, n_folds=3)
    labels = training_labels(spark, data_dir, "quality", is_held_out)
    return _with_fold(
        score_quality(_read_documents(spark, data_dir), labels), is_held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    is_held_out = in_fold(0, n_folds=5)
    labels = training_labels(spark, data_dir, "toxic", is_held_out)
    return _with_fold(
        score_toxicity(_read_documents(spark, data_dir), labels), is_held_out
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of three lines or fifty words, keeping the first occurrence."""
    return remove_repeated_text(_read_documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license families and the paragraphs containing the notices."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "families", "notices"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces_df = pack_documents(
        _read_documents(spark, data_dir), tokenizer_file(BYTE_VOCABULARY), end_id=1
    )
    crc = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to integers and find the top 20 by inner product for every twentieth id."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    quantized = transform("embedding", lambda x: floor(64 * x.cast("double")))
    vectors_df = read_table(spark, data_dir, "embeddings").filter(is_finite)
    vectors_df = vectors_df.select("vec_id", quantized.alias("embedding"))
    return exact_top_k(vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=20)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and a hash of the matched item ids."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups_df.select("doc_id", hex_fingerprint, "component_id")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through a token store and return offsets, token counts and checksums."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    store.write(
        _read_documents(spark, data_dir), tokenizer_file(WORD_VOCABULARY), end_id=2
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` is in the given fold of a deterministic hash split."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def training_labels(
    spark: SparkSession, data_dir: str, label_column: str, is_held_out: Column
) -> DataFrame:
    """Read `label_column` from the `labels` table as `label`, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return labels.select("doc_id", col(label_column).alias("label"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _with_fold(scores_df: DataFrame, is_held_out: Column) -> DataFrame:
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
