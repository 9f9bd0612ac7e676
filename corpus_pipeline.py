"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. Every stage except the last preserves its input columns. Null and empty texts
pass the filters, though near-duplicate removal keeps only one. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, length, octet_length, when

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.documents import materialize_in_small_batches, unique_column_name
from holdfast.llm.encoding import tokenizer_file
from holdfast.llm.line_dedup import remove_repeated_text
from holdfast.llm.packing import pack_documents
from holdfast.llm.queries import BYTE_VOCABULARY, in_fold, training_labels
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.toxicity import drop_toxic
from holdfast.scratch import materialize
from holdfast.session import build_session
from holdfast.sources.tables import read_table

MIN_RETENTION_RATIO = 0.02


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on four of the five label folds."""
    return drop_toxic(
        docs, training_labels(spark, sf_dir, "toxic", in_fold(0, n_folds=5))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate text spans, update `n_chars`, and drop documents with too little text left.

    Span removal leaves a near-duplicate blank or with only its changed words, so the next stage
    could no longer match it to the original. A document is therefore dropped if it retains less
    than `MIN_RETENTION_RATIO` of its bytes.
    """
    original_size_col = unique_column_name(docs, "size_before")
    count_cols = unique_column_name(docs, "n_lines_removed"), unique_column_name(
        docs, "n_words_removed"
    )
    is_modified = greatest(*count_cols) > 0
    deduped_df = remove_repeated_text(
        docs.withColumn(original_size_col, octet_length("text")),
        count_columns=count_cols,
    )
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    meets_min_retention = octet_length("text") >= MIN_RETENTION_RATIO * col(
        original_size_col
    )
    filtered_df = deduped_df.filter(
        ~is_modified | (meets_min_retention & col("text").rlike(r"\S"))
    )
    result_df = (
        filtered_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else filtered_df
    )
    return result_df.drop(original_size_col, *count_cols)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster, dropping duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are benchmark text.

    The result is materialized here because a deferred scan would use Spark's large batch size.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return materialize_in_small_batches(drop_contaminated(docs, benchmark_df))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return them as segments of sequences of up to 2,048 tokens."""
    return pack_documents(docs, tokenizer_file(BYTE_VOCABULARY), end_id=1)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write its output."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet table for the pieces"
    )
    args = parser.parse_args()
    run(build_session("holdfast-corpus"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
