"""Small synthetic corpora for the corpus operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.schema import INT, LONG, STRING, struct
from holdfast.session import create_local_df

SYLLABLES = [
    "an",
    "ber",
    "co",
    "dé",
    "el",
    "fi",
    "gor",
    "ha",
    "in",
    "ju",
    "ka",
    "lo",
    "mi",
    "ñu",
]

# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "key fields verdict rejected deleted lines context count row spans item_ids label features "
    "fingerprint shard start ids score evidence notices n_tokens n_lines_removed odd.name "
    "anchors n_words_removed"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate a line of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(prose(10_000 + line, 12) + "." for line in range(4_000))

# Nulls, blanks, duplicate rows, a duplicate ID, min/max IDs, control characters and a long text.
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n "),
    (9004, "A repeated row."),
    (9004, "A repeated row."),
    (9005, "One text of a shared id"),
    (9005, "and its other text"),
    (-(2**63), "ÀÉ\u00a0漢字\u3000📞 \x00\x7f\x0b it's <|endoftext|> e\u0301"),
    (2**63 - 1, "x" * 3_000),
    (9006, LONG_TEXT),
]


def create_documents_df(spark: SparkSession, rows, n_partitions: int = 2) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return create_local_df(spark, rows, struct(doc_id=LONG, text=STRING)).coalesce(
        n_partitions
    )


def create_labels_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with `doc_id` and `label` columns."""
    return create_local_df(spark, rows, struct(doc_id=LONG, label=INT)).coalesce(1)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`."""
    return docs.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])
