"""Binary storage for token ids, compressed per document with a shared dictionary.

The dictionary improves compression of short documents, and one frame per document allows random
access without reading adjacent documents. A store is a directory with this layout:

    dictionary.zstd   the zstandard dictionary
    shards/*.bin      MAGIC, the dictionary's SHA-256, then one frame per document, sorted by id
    index/            Parquet: the file, byte offset and size of each document's frame
    manifest.json     the dictionary hash, the id dtype and per-shard token counts; written last
"""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, floor

from holdfast import storage
from holdfast.errors import HoldfastError, MissingInputError
from holdfast.functions.arrays import count_below
from holdfast.llm.chunks import Chunk
from holdfast.llm.dictionaries import train_dictionary
from holdfast.llm.documents import sample_texts
from holdfast.llm.encoding import ID_TYPE, SharedTokenizer, encodable_text
from holdfast.operators.ordering import compute_slice_boundaries
from holdfast.schema import INT, LONG, struct
from holdfast.session import create_local_df
from holdfast.sources.byte_ranges import create_file, open_file

MAGIC = b"TOKZSTD1"
DICTIONARY_BYTES = 110 << 10

_SEGMENT_BYTES = 256
_READ_BYTES = 4 << 20
_INDEX_SCHEMA = (
    "doc_id bigint, shard int, file string, offset bigint, n_bytes bigint, "
    "start bigint, n_tokens bigint"
)


class TokenStore:
    """A directory of compressed token ids on any file system supported by both Spark and Arrow."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        sample_docs: int = 2_000,
        sample_bytes: int = 8 << 20,
    ) -> "TokenStore":
        """Tokenize each document, append `end_id`, and write the results sorted by `doc_id`.

        The dictionary is trained on at most `sample_docs` texts and `sample_bytes` in total. A null
        or empty text is encoded as just `end_id`. Every row is stored: null ids sort first, and
        duplicate ids are ordered by their frame bytes. Empty input produces an empty store.

        Raises:
            HoldfastError: If the directory already contains a store. Nothing is overwritten.
        """
        if storage.exists(self.spark, self._at("index")):
            raise HoldfastError(f"{self.path} holds a token store already")
        tokenizer = SharedTokenizer(self.spark, tokenizer_path)
        id_type = "<u2" if max(tokenizer.n_ids - 1, end_id) < 1 << 16 else "<u4"

        def tokenize(texts: pa.Array) -> Iterator[np.ndarray]:
            encoded = tokenizer.encoder().encode(texts, end_id)
            return (np.frombuffer(ids, ID_TYPE).astype(id_type) for ids in encoded)

        @arrow_udf("binary")
        def tokenize_to_bytes(texts: pa.Array) -> pa.Array:
            return pa.array([ids.tobytes() for ids in tokenize(texts)], pa.binary())

        texts = docs.select(encodable_text().alias("text"))
        sample_df = sample_texts(texts, sample_docs, sample_bytes)
        samples = sorted(
            bytes(row[0])
            for row in sample_df.select(tokenize_to_bytes("text")).collect()
        )
        dictionary = train_dictionary(samples, DICTIONARY_BYTES, _SEGMENT_BYTES)
        storage.write_bytes(self.spark, self._at("dictionary.zstd"), dictionary)

        @arrow_udf("n_tokens bigint, frame binary")
        def tokenize_and_compress(texts: pa.Array) -> pa.Array:
            zstd_dict = zstandard.ZstdCompressionDict(dictionary)
            compressor = zstandard.ZstdCompressor(
                dict_data=zstd_dict, write_checksum=True
            )
            frames = [
                (len(ids), compressor.compress(ids.tobytes()))
                for ids in tokenize(texts)
            ]
            return pa.array(
                frames, pa.struct({"n_tokens": pa.int64(), "frame": pa.binary()})
            )

        doc_id = col("doc_id").cast("bigint")
        boundaries = compute_slice_boundaries(docs, doc_id, slices_per_task=1)
        frames = docs.select(
            doc_id.alias("doc_id"),
            count_below(doc_id, boundaries).alias("shard"),
            tokenize_and_compress(encodable_text()).alias("stored"),
        )
        self._write_shards(
            frames.select("doc_id", "shard", "stored.*"),
            len(boundaries) + 1,
            dictionary,
        )
        tokens_by_shard = dict(self.index().groupBy("shard").sum("n_tokens").collect())
        manifest = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "id_type": id_type,
            "shard_tokens": [
                tokens_by_shard.get(shard, 0) for shard in range(len(boundaries) + 1)
            ],
        }
        storage.write_json(self.spark, self._at("manifest.json"), manifest)
        return self

    def index(self) -> DataFrame:
        """Return each document's frame location. `start` is its token offset within the shard."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self._at("index"))

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read all documents, or fetch only those matching a predicate on `doc_id`.

        Returns:
            `doc_id`, `start` (the document's token offset within the store), `n_tokens`, and
            `ids` as little-endian 32-bit integers.

        Raises:
            MissingInputError: If the store is incomplete or its dictionary does not match the
                hash in the manifest.
        """
        if not storage.exists(self.spark, self._at("manifest.json")):
            raise MissingInputError(f"there is no finished token store at {self.path}")
        manifest = storage.read_json(self.spark, self._at("manifest.json"))
        dictionary = storage.read_bytes(self.spark, self._at("dictionary.zstd"))
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise MissingInputError(
                f"the dictionary of {self.path} does not match its manifest"
            )
        shard_dir = self._at("shards")
        id_type = manifest["id_type"]
        index_df = self.index() if predicate is None else self.index().filter(predicate)
        shard_starts = enumerate(accumulate(manifest["shard_tokens"], initial=0))
        shard_starts_df = create_local_df(
            self.spark, shard_starts, struct(shard=INT, shard_start=LONG)
        )
        read_block = floor(col("offset") / _READ_BYTES)
        return (
            index_df.join(broadcast(shard_starts_df), "shard")
            .withColumn("start", col("shard_start") + col("start"))
            .repartition(len(manifest["shard_tokens"]), "shard", read_block)
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                lambda entries: _read_frames(entries, shard_dir, dictionary, id_type),
                "doc_id bigint, start bigint, n_tokens bigint, ids binary",
            )
        )

    def _write_shards(
        self, frames: DataFrame, n_shards: int, dictionary: bytes
    ) -> None:
        shard_dir = self._at("shards")
        header = _header(dictionary)
        storage.make_folder(self.spark, shard_dir)
        (
            frames.repartitionById(n_shards, "shard")
            .sortWithinPartitions("doc_id", "frame")
            .mapInArrow(
                lambda batches: _write_shard(batches, shard_dir, header), _INDEX_SCHEMA
            )
            .write.parquet(self._at("index"))
        )

    def _at(self, name: str) -> str:
        return storage.join(self.path, name)


def _header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _write_shard(
    batches: Iterator[pa.RecordBatch], shard_dir: str, header: bytes
) -> Iterator[pa.RecordBatch]:
    """Write one shard and yield its index entries.

    Each task attempt writes a uniquely named file. Spark commits the index from only one attempt,
    so a failed or retried task leaves at most an orphaned file.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"{first_batch['shard'][0].as_py():06d}-{uuid.uuid4().hex}.bin"
    byte_offset, token_offset = len(header), 0
    with create_file(storage.join(shard_dir, file_name)) as file:
        file.write(header)
        for batch in chain([first_batch], batches):
            frames, n_tokens = Chunk.of(batch["frame"]), batch["n_tokens"].to_numpy()
            file.write(frames.data)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": byte_offset + frames.offsets[:-1],
                    "n_bytes": np.diff(frames.offsets),
                    "start": token_offset + np.cumsum(n_tokens) - n_tokens,
                    "n_tokens": n_tokens,
                }
            )
            byte_offset, token_offset = (
                byte_offset + len(frames.data),
                token_offset + n_tokens.sum(),
            )


def _read_frames(
    batches: Iterator[pa.RecordBatch], shard_dir: str, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    header = _header(dictionary)
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    for entries in chain.from_iterable(map(_split_contiguous_reads, batches)):
        path = storage.join(shard_dir, entries["file"][0].as_py())
        offsets = np.concatenate([[0], np.cumsum(entries["n_bytes"].to_numpy())])
        with open_file(path) as file:
            if file.read_at(len(header), 0) != header:
                raise OSError(f"{path} was not written with this store's dictionary")
            data = np.frombuffer(
                file.read_at(offsets[-1], entries["offset"][0].as_py()), np.uint8
            )
        token_arrays = [
            np.frombuffer(decompress(frame), id_type)
            for frame in Chunk(data, offsets).strings()
        ]
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"],
                "start": entries["start"],
                "n_tokens": [len(ids) for ids in token_arrays],
                "ids": [ids.astype(ID_TYPE).tobytes() for ids in token_arrays],
            }
        )


def _split_contiguous_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted index entries into contiguous byte ranges that each fit one bounded read."""
    shard, offset, size = (
        entries[name].to_numpy() for name in ("shard", "offset", "n_bytes")
    )
    has_gap = (np.diff(shard) != 0) | (np.diff(offset) != size[:-1])
    starts = [0, *np.flatnonzero(has_gap | (np.diff(offset // _READ_BYTES) != 0)) + 1]
    return (
        entries[start:end] for start, end in zip(starts, [*starts[1:], len(entries)])
    )
