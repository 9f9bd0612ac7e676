"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree over its pre-tokens, whose nodes store character and token sums.
An edit locates the affected leaves by position, re-encodes only their text, and updates the sums
in their ancestors.
"""

from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from holdfast.llm.chunks import chunks
from holdfast.llm.documents import with_struct_fields
from holdfast.llm.encoding import ID_TYPE, Encoder, SharedTokenizer, encodable_text

PRE_TOKENS_PER_LEAF = 8

# Maximum number of pre-tokens per leaf before the tree is rebuilt.
_MAX_PER_LEAF = 4 * PRE_TOKENS_PER_LEAF
_DOCUMENTS_PER_BATCH = 512
_COUNT_RESULT_TYPE = pa.struct({"count_tree": pa.binary(), "n_tokens": pa.int64()})
_EDIT_RESULT_TYPE = pa.struct(
    {
        "count_tree": pa.binary(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "n_tokens_before": pa.int64(),
        "n_chars_encoded": pa.int64(),
    }
)


class CountTree:
    """A segment tree in heap layout: node 1 is the root, and node i has children 2i and 2i + 1."""

    def __init__(self, serialized: bytes):
        sums = array("i", serialized)
        self.chars = sums[: len(sums) // 2]
        self.tokens = sums[len(sums) // 2 :]

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> "CountTree":
        """Build a tree from a (2, n) matrix of per-leaf character and token counts."""
        n_leaves = leaves.shape[1]
        width = 1 << max(n_leaves - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + n_leaves] = leaves
        while width > 1:
            level = sums[:, width : 2 * width]
            sums[:, width // 2 : width] = level[:, ::2] + level[:, 1::2]
            width //= 2
        return cls(sums.tobytes())

    @property
    def n_tokens(self) -> int:
        """The document's total token count."""
        return self.tokens[1]

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        return (self.chars + self.tokens).tobytes()

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing, or nearest to, a character position and its start offset."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start, width = 1, 0, len(self.chars) // 2
        while node < width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replaced(
        self, first_leaf: int, last_leaf: int, sizes: np.ndarray
    ) -> "CountTree":
        """Replace an inclusive range of leaves with pre-tokens of the given `sizes`.

        Returns this tree updated in place, or a rebuilt tree if the leaves would overflow.
        """
        n_leaves = last_leaf - first_leaf + 1
        n_new = sizes.shape[1]
        if n_new > n_leaves * _MAX_PER_LEAF:
            sums = np.array([self.chars, self.tokens])
            before = sums[:, len(self.chars) // 2 : first_leaf]
            after = sums[:, last_leaf + 1 :]
            leaves = np.hstack([before, _group_into_leaves(sizes), after])
            return CountTree.of_leaves(leaves[:, leaves[0] > 0])
        for sums, values in zip((self.chars, self.tokens), sizes.tolist()):
            for i in range(n_leaves):
                leaf_values = values[
                    i * n_new // n_leaves : (i + 1) * n_new // n_leaves
                ]
                node = first_leaf + i
                delta = sum(leaf_values) - sums[node]
                while node:
                    sums[node] += delta
                    node //= 2
        return self


class TokenCounter:
    """Counts tokens with a given tokenizer and updates the counts incrementally after edits.

    Both operations run row by row, without a shuffle. Document ids are not read, so null ids and
    duplicate rows are preserved. Empty input gives no rows.
    """

    def __init__(self, tokenizer: SharedTokenizer):
        self.tokenizer = tokenizer

    def count(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens` and the `count_tree` to store with the text. Null text has 0 tokens."""
        tokenizer = self.tokenizer

        @arrow_udf(from_arrow_type(_COUNT_RESULT_TYPE))
        def count_tokens(texts: pa.Array) -> pa.Array:
            trees = _build_count_trees(tokenizer.encoder(), texts)
            return pa.array(
                [(tree.to_bytes(), tree.n_tokens) for tree in trees], _COUNT_RESULT_TYPE
            )

        return with_struct_fields(docs, count_tokens(encodable_text()))

    def edit(
        self, docs: DataFrame, edits: Column, tree_column: str | None = "count_tree"
    ) -> DataFrame:
        """Apply edits to documents, updating `text`, `count_tree` and `n_tokens`.

        Args:
            docs: Rows returned by `count` or a previous `edit`, plus any new documents.
            edits: An array of structs, applied in order. Each replaces `length` characters at
                offset `start` with `replacement`. Positions are clamped to the current text.
                A null array or edit is a no-op; null fields default to 0 or the empty string.
            tree_column: The column of serialized trees, if any. Missing trees are built first.

        Returns:
            The updated rows, with `n_tokens_before` (the token count before the edits) and
            `n_chars_encoded` (the number of characters re-encoded for the edits).
        """
        tokenizer = self.tokenizer

        @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
        def edit_documents(
            texts: pa.Array, serialized_trees: pa.Array, doc_edits: pa.Array
        ) -> pa.Array:
            results = []
            for start in range(0, len(texts), _DOCUMENTS_PER_BATCH):
                batch_slice = slice(start, start + _DOCUMENTS_PER_BATCH)
                batch_columns = [
                    column[batch_slice].to_pylist()
                    for column in (texts, serialized_trees, doc_edits)
                ]
                results.append(_apply_edits(tokenizer.encoder(), *batch_columns))
            return pa.concat_arrays(results)

        non_null_edits = coalesce(array_compact(edits), F.array())
        existing_trees = col(tree_column) if tree_column else lit(None).cast("binary")
        return with_struct_fields(
            docs, edit_documents(encodable_text(), existing_trees, non_null_edits)
        )


def _apply_edits(
    encoder: Encoder,
    texts: list[str],
    serialized_trees: list[bytes | None],
    edits: Sequence[list[dict]],
) -> pa.Array:
    """Apply edits in rounds of one per document, encoding each round as a single batch."""
    uncounted_texts = [
        text for text, tree in zip(texts, serialized_trees) if tree is None
    ]
    new_trees = _build_count_trees(
        encoder, pa.array(uncounted_texts, pa.large_string())
    )
    trees = [
        next(new_trees) if tree is None else CountTree(tree)
        for tree in serialized_trees
    ]
    n_tokens_before = [tree.n_tokens for tree in trees]
    n_chars_encoded = [0] * len(texts)
    active_indices, edit_index = range(len(texts)), 0
    while active_indices := [i for i in active_indices if edit_index < len(edits[i])]:
        leaf_ranges, regions = [], []
        for i in active_indices:
            texts[i], leaf_range, region = _apply_text_edit(
                texts[i], trees[i], edits[i][edit_index]
            )
            leaf_ranges.append(leaf_range)
            regions.append(region)
            n_chars_encoded[i] += len(region)
        region_sizes = _pre_token_sizes(encoder, pa.array(regions, pa.large_string()))
        for i, leaf_range, sizes in zip(active_indices, leaf_ranges, region_sizes):
            trees[i] = trees[i].replaced(*leaf_range, sizes)
        edit_index += 1
    rows = zip(trees, texts, n_tokens_before, n_chars_encoded)
    return pa.array(
        [(tree.to_bytes(), tree.n_tokens, *rest) for tree, *rest in rows],
        _EDIT_RESULT_TYPE,
    )


def _build_count_trees(encoder: Encoder, texts: pa.Array) -> Iterator[CountTree]:
    return (
        CountTree.of_leaves(_group_into_leaves(sizes))
        for sizes in _pre_token_sizes(encoder, texts)
    )


def _apply_text_edit(
    text: str, tree: CountTree, edit: dict
) -> tuple[str, tuple[int, int], str]:
    """Return the edited text, the inclusive range of affected leaves, and that range's new text.

    A pre-token boundary depends on the character on either side of it. Including one character of
    context around the edit keeps the outer boundaries of the affected leaves valid.
    """
    start = min(max(edit["start"] or 0, 0), len(text))
    end = min(start + max(edit["length"] or 0, 0), len(text))
    first_leaf, region_start = tree.locate(start - 1)
    last_leaf, last_leaf_start = tree.locate(end)
    region_end = last_leaf_start + tree.chars[last_leaf]
    region = (
        text[region_start:start] + (edit["replacement"] or "") + text[end:region_end]
    )
    return (
        text[:region_start] + region + text[region_end:],
        (first_leaf, last_leaf),
        region,
    )


def _pre_token_sizes(encoder: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a (2, n) matrix of character and token counts per pre-token for each text."""
    for chunk in chunks(texts):
        text_offsets, pre_tokens, ids = encoder.pre_tokens(chunk)
        n_chars = pc.utf8_length(
            pre_tokens.to_arrow().view(pa.large_string())
        ).to_numpy()
        sizes = np.stack([n_chars, np.diff(ids.offsets) // ID_TYPE.itemsize])
        yield from (
            sizes[:, start:end] for start, end in pairwise(text_offsets.tolist())
        )


def _group_into_leaves(sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        sizes, np.arange(0, sizes.shape[1], PRE_TOKENS_PER_LEAF), axis=1
    )
