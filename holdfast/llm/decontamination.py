"""Detect and remove benchmark contamination in a training corpus.

Texts are tokenised into words: runs of ASCII letters, digits and any non-ASCII characters, with
A to Z lowercased. The hashes of all benchmark word n-grams are broadcast. Every n-gram of every
document is looked up in that index, and each candidate match is verified against the benchmark
text, so hash collisions never cause false positives. The corpus is not shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from holdfast.functions.text import named
from holdfast.llm.chunks import Chunk, chunks
from holdfast.llm.documents import with_struct_fields
from holdfast.llm.words import Words, terminated_text
from holdfast.scratch import materialize

# Maximum size of the benchmark text per broadcast. Its index is about six times as large.
MAX_BROADCAST_TEXT_BYTES = 16 << 20

_SPAN = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
_HITS = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(_SPAN),
        "item_ids": pa.list_(pa.string()),
    }
)


class _Index(NamedTuple):
    """Benchmark n-grams sorted by hash, with a single-hash Bloom filter to prefilter lookups."""

    lengths: set[int]
    may_occur: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    normalised: bytes
    item_ids: list[str]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Index":
        words = Words.of(Chunk.of(items["text"].combine_chunks()))
        item_idx = words.text_of(np.arange(len(words.starts)))
        ngram_lengths = np.minimum(np.diff(words.first), window_words)[item_idx]
        in_bounds = (
            np.arange(len(item_idx)) + ngram_lengths <= words.first[item_idx + 1]
        )
        hashes, locations = [], []
        for length, ngram_hashes in words.window_hashes(window_words):
            starts = np.flatnonzero(in_bounds & (ngram_lengths == length))
            hashes.append(ngram_hashes[starts])
            locations.append(
                np.column_stack(
                    [
                        item_idx[starts],
                        words.bounds[starts],
                        words.bounds[starts + length],
                    ]
                )
            )
        hashes = np.concatenate(hashes)
        locations = np.concatenate(locations).astype(np.int32)
        bloom_filter = np.zeros(8 << len(hashes).bit_length(), bool)
        bloom_filter[hashes % len(bloom_filter)] = True
        order = np.argsort(hashes)
        lengths = set(np.unique(ngram_lengths).tolist())
        item_ids = items["item_id"].to_pylist()
        return cls(
            lengths,
            bloom_filter,
            hashes[order],
            locations[order],
            words.normalised,
            item_ids,
        )

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, int, int, frozenset[str]]]:
        """Yield (text index, start word, end word, item ids) for every verified match."""
        lookup_item_ids = cache(self._items_with)
        for length, ngram_hashes in words.window_hashes(max(self.lengths, default=0)):
            if length not in self.lengths:
                continue
            starts = np.flatnonzero(
                self.may_occur[ngram_hashes.view(np.int64) & (len(self.may_occur) - 1)]
            )
            hash_idx = np.searchsorted(self.hashes, ngram_hashes[starts]) % len(
                self.hashes
            )
            starts = starts[self.hashes[hash_idx] == ngram_hashes[starts]]
            starts = starts[words.text_of(starts) == words.text_of(starts + length - 1)]
            for text_idx, start in zip(words.text_of(starts).tolist(), starts.tolist()):
                ngram = words.normalised[
                    words.bounds[start] : words.bounds[start + length]
                ]
                if matched_ids := lookup_item_ids(ngram_hashes[start], ngram):
                    yield text_idx, start, start + length, matched_ids

    def _items_with(self, ngram_hash: np.uint64, ngram: bytes) -> frozenset[str]:
        hash_range = slice(
            self.hashes.searchsorted(ngram_hash),
            self.hashes.searchsorted(ngram_hash, "right"),
        )
        return frozenset(
            self.item_ids[item_idx]
            for item_idx, start, end in self.places[hash_range].tolist()
            if self.normalised[start:end] == ngram
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark n-gram.

    An n-gram is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Null and empty texts have no words and are never flagged, and an empty benchmark flags nothing.
    Rows are evaluated independently, so null ids and duplicate rows are preserved. Items are
    identified by `item_id` cast to string, with null treated as the empty string. A benchmark
    larger than `max_broadcast_bytes` is split into shards of about that size, and the corpus is
    scanned once per shard.

    Returns:
        `docs` with `n_words`, `n_hit`, the sorted matching `item_ids`, the merged match `spans` as
        half-open ranges of words (`first_word`, `end_word`) and of UTF-8 bytes (`start`, `end`),
        and `contaminated`: true if at least one word and at least `min_percent` of the words match.
    """
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = benchmark.select(item_id, terminated_text().alias("text"))
    n_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(n_bytes / max_broadcast_bytes)
    annotated_df = docs.withColumns(
        {
            name: array().cast(from_arrow_type(_HITS[name].type))
            for name in ("spans", "item_ids")
        }
    )
    for shard_id in range(n_shards):
        shard_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        )
        index = _Index.of(shard_df.distinct().toArrow(), window_words)
        annotated_df = _scan(
            materialize(annotated_df) if shard_id else annotated_df, index
        )
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    return annotated_df.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged."""
    packed_df = docs.select("text", struct(*map(named, docs.columns)).alias("row"))
    return (
        find_contamination(packed_df, benchmark, **options)
        .where("not contaminated")
        .select("row.*")
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the `find_contamination` result with spans removed from `text`. Nulls are preserved."""
    starts = concat(array(lit(0).cast("bigint")), col("spans.end"))
    ends = concat(col("spans.start"), array(octet_length("text").cast("bigint")))

    def extract_unmatched(text_bytes: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )

    segments = transform(array(col("text").cast("binary")), extract_unmatched)[0].cast(
        "array<string>"
    )
    cleaned_text = when(size("spans") > 0, array_join(segments, "")).otherwise(
        col("text")
    )
    return find_contamination(docs, benchmark, **options).withColumn(
        "text", cleaned_text
    )


def _scan(docs: DataFrame, index: _Index) -> DataFrame:
    """Match against one benchmark shard and merge the results with each row's existing matches."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))

    @arrow_udf(from_arrow_type(_HITS))
    def find_matches(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        previous_matches = zip(spans.to_pylist(), item_ids.to_pylist())
        rows = []
        for words in map(Words.of, chunks(texts)):
            matches_by_text = defaultdict(list)
            for text_idx, *match in _Index(*broadcast_index.value).occurrences(words):
                matches_by_text[text_idx].append(match)
            for text_idx in range(len(words.first) - 1):
                rows.append(
                    _summarize_matches(
                        words,
                        text_idx,
                        matches_by_text.get(text_idx, []),
                        *next(previous_matches),
                    )
                )
        return pa.array(rows, _HITS)

    return with_struct_fields(
        docs, find_matches(terminated_text(), "spans", "item_ids")
    )


def _summarize_matches(
    words: Words, text: int, matches: list, spans: list[dict], item_ids: list[str]
) -> tuple:
    doc_start, doc_end = words.first[text : text + 2].tolist()
    previous_ranges = [
        (doc_start + span["first_word"], doc_start + span["end_word"]) for span in spans
    ]
    merged = []
    for start, end in sorted(
        previous_ranges + [(start, end) for start, end, _ in matches]
    ):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return (
        doc_end - doc_start,
        sum(end - start for start, end in merged),
        [
            (start - doc_start, end - doc_start, *words.byte_range(start, end))
            for start, end in merged
        ],
        sorted(set(item_ids).union(*{matched_ids for _, _, matched_ids in matches})),
    )
