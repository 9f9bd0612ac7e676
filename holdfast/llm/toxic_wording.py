"""Select the training vocabulary for the two toxicity dictionaries from a labelled sample.

Toxic documents are mostly non-toxic text, so dictionaries trained on whole documents barely differ.
The toxic dictionary is instead trained on words distinctive of the toxic sample, and the non-toxic
dictionary on the most similar words in the non-toxic sample.
"""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from holdfast.functions.text import ascii_lower
from holdfast.scratch import materialize

# Words are compared both by prefix, which groups inflected forms, and in full.
_STEM_BYTES = (4, 5, 6, 7, 8, 64)
_MIN_TEXTS = 3
_MAX_SUPPORT_PER_TEXT = 3
_MIN_RATE_RATIO = 12
_FRAGMENT_BYTES = 5
_NON_WORD_PATTERN = r"[\p{ASCII}&&[^0-9a-z]]+"


def count_training_words(sample_df: DataFrame) -> tuple[Counter[bytes], Counter[bytes]]:
    """Return counts of similar non-toxic words and of toxic words, each with a trailing space.

    `sample_df` is a materialized table of `text` and `label`. Its size bounds all data collected
    or broadcast here. Both counters are empty unless it contains words from both classes.
    """
    occurrences = _explode_word_occurrences(sample_df)
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            count_if(col("label") == 0).alias("n_ordinary"),
            count_if(col("label") == 1).alias("n_toxic"),
        )
    )

    def collect_counts(column: str, condition: Column) -> Counter[bytes]:
        rows = (
            word_counts.filter((col(column) > 0) & condition)
            .select("word", column)
            .collect()
        )
        return Counter({bytes(word): n for word, n in rows})

    toxic_stems = _find_toxic_stems(occurrences.filter("label = 1"), word_counts)
    has_toxic_stem = exists(_stems(), lambda stem: stem.isin(toxic_stems))
    toxic_counts = collect_counts("n_toxic", has_toxic_stem)
    return (
        collect_counts(
            "n_ordinary", ~has_toxic_stem & _shares_a_fragment(list(toxic_counts))
        ),
        toxic_counts,
    )


def _explode_word_occurrences(sample_df: DataFrame) -> DataFrame:
    def add_context(word: Column, index: Column) -> Column:
        return struct(
            concat(word, lit(" ")).cast("binary").alias("word"),
            F.hash(get("words", index - 1)).alias("before"),
            F.hash(get("words", index + 1)).alias("after"),
        )

    words = array_remove(split(ascii_lower(col("text")), _NON_WORD_PATTERN), "")
    tokenized_df = sample_df.select(
        "label", xxhash64("text").alias("text"), words.alias("words")
    )
    return tokenized_df.select("label", "text", inline(transform("words", add_context)))


def _find_toxic_stems(
    toxic_occurrences: DataFrame, word_counts: DataFrame
) -> list[bytes]:
    """Return the stems that are strongly and significantly overrepresented in toxic text.

    Support counts each distinct neighbouring word once and is capped per text, so near-duplicates
    or a word repeated within a single text do not produce false positives.
    """
    sums = [F.sum(name).alias(name) for name in ("n_ordinary", "n_toxic")]
    n_non_toxic, n_toxic = word_counts.agg(*sums).first()
    if not n_non_toxic or not n_toxic:
        return []
    stemmed_df = word_counts.withColumn("stem", explode(_stems()))
    candidate_stems = materialize(
        stemmed_df.groupBy("stem").agg(*sums).filter("n_toxic > 1")
    )
    significance_threshold = math.log1p(candidate_stems.count()) / math.log1p(
        n_non_toxic / n_toxic
    )

    def is_overrepresented(support: Column) -> Column:
        expected = col("n_ordinary") * (n_toxic / n_non_toxic)
        return (support > significance_threshold) & (
            support >= _MIN_RATE_RATIO * expected
        )

    support = least(_MAX_SUPPORT_PER_TEXT * col("text"), "before", "after")
    toxic_stems = (
        toxic_occurrences.withColumn("stem", explode(_stems()))
        .join(
            broadcast(candidate_stems.filter(is_overrepresented(col("n_toxic")))),
            "stem",
        )
        .groupBy("stem", "n_ordinary")
        .agg(
            *[
                F.size(collect_set(name)).alias(name)
                for name in ("text", "before", "after")
            ]
        )
        .filter(is_overrepresented(support) & (col("text") >= _MIN_TEXTS))
    )
    return [bytes(row.stem) for row in toxic_stems.collect()]


def _stems() -> Column:
    def extract_stem(n_bytes: int, prev_n_bytes: int) -> Column:
        return when(length("word") > prev_n_bytes, substring("word", 1, n_bytes))

    return array_compact(array(*map(extract_stem, _STEM_BYTES, (0, *_STEM_BYTES))))


def _shares_a_fragment(words: list[bytes]) -> Column:
    size = _FRAGMENT_BYTES
    padded_word = concat(lit(b" "), "word")
    ngrams = {
        (b" " + word)[i : i + size]
        for word in words
        for i in range(len(word) + 2 - size)
    }
    starts = sequence(lit(1), length("word"))
    return exists(
        starts, lambda start: padded_word.substr(start, lit(size)).isin(ngrams)
    )
