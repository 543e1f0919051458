"""Compressed binary storage for token ids, with random access to individual documents.

A store is a directory containing:

- ``dictionary.zdict``: a Zstandard dictionary trained on serialised id arrays, so that short documents compress too.
- ``shards/*.zst``: one Zstandard frame per document, in ascending ``doc_id`` order. A frame holds the document's ids as
  little-endian unsigned 16-bit integers, or 32-bit if the vocabulary requires it.
- ``index/*``: Parquet files with one row per document: its ``shard``, the ``offset`` and ``size`` of its frame, its
  ``n_tokens`` and its global token offset ``start``.
- ``manifest.json``: the id dtype, SHA-256 checksums of the dictionary and tokenizer, the index path and the ordered
  shard list. It is written last. Files it does not list are orphans from failed attempts and are never read.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.llm.common.batches import (
    flatten_lists,
    cache_per_worker,
    iter_run_bounds,
    split_batches,
)
from quaymill.llm.common.frames import bounded_sample, stored
from quaymill.llm.common.streams import create_file, open_file
from quaymill.llm.tokens.pieces import BATCH_BYTES, PieceEncoder, TokenizerFile
from quaymill.sources import files
from quaymill.sources.workspace import releasing_stages

SHORT_DOCUMENT_BYTES = 8192


class IdSerializer:
    """Encodes texts with the ``tokenizers`` library into packed id arrays, each terminated by ``end_id``."""

    def __init__(self, file: TokenizerFile, end_id: int, id_type: np.dtype):
        tokenizer = file.load()
        model = tokenizer.model
        self._encoder = PieceEncoder(
            file,
            encode_word=lambda word: [token.id for token in model.tokenize(word)],
            encode_piece=lambda piece: tokenizer.encode(
                piece, add_special_tokens=False
            ).ids,
        )
        self._end_id = end_id
        self._id_type = id_type

    def serialize(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array of token ids per text."""
        ids, offsets = flatten_lists(self._encoder.encode(texts))
        terminated_ids = np.insert(
            ids.to_numpy().astype(self._id_type), offsets[1:], self._end_id
        )
        return [
            terminated_ids[start:end]
            for start, end in pairwise(offsets + np.arange(len(offsets)))
        ]


class TokenStore:
    """A token store on any file system accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)

    @releasing_stages()
    def write(
        self,
        docs: DataFrame,
        tokenizer: str,
        end_id: int,
        dictionary_bytes: int = 112_640,
        sample_documents: int = 4000,
        level: int = 3,
    ) -> "TokenStore":
        """Tokenize each full text with the file at the path ``tokenizer``, append ``end_id`` and write a new store.

        The dictionary is trained on at most ``sample_documents`` short documents. A null or empty text is stored as
        just ``end_id``. All rows are written, including duplicates, sorted by ``doc_id`` with nulls last and ties
        broken by text hash. Each shuffle partition becomes a shard. An interrupted write is safe to retry.
        """
        if "manifest.json" in files.list_names(self.spark, self.path):
            raise FileExistsError(f"{self.path} already holds a token store")
        file = TokenizerFile(tokenizer)
        id_type = np.dtype(
            "<u2" if max(end_id, *file.load().get_vocab().values()) < 2**16 else "<u4"
        )
        get_serializer = cache_per_worker(
            self.spark, lambda: IdSerializer(file, end_id, id_type)
        )
        texts = docs.select(F.col("doc_id").cast("long"), "text")

        dictionary = _train_dictionary(
            texts, get_serializer, dictionary_bytes, sample_documents
        )
        with create_file(f"{self.path}/dictionary.zdict") as stream:
            stream.write(dictionary)
        index_df = stored(
            _write_shards(
                texts, get_serializer, dictionary, level, f"{self.path}/shards"
            )
        )
        shards = sorted(
            index_df.groupBy("number", "shard")
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .collect()
        )
        shard_starts = [0] * (shards[-1].number + 1 if shards else 0)
        for shard, shard_start in zip(
            shards, accumulate((shard.n_tokens for shard in shards), initial=0)
        ):
            shard_starts[shard.number] = shard_start
        global_start = F.from_json(F.lit(json.dumps(shard_starts)), "array<bigint>")[
            F.col("number")
        ] + F.col("start")
        index_path = f"index/{uuid.uuid4().hex}"
        index_df.withColumn("start", global_start).drop("number").write.parquet(
            f"{self.path}/{index_path}"
        )

        manifest = {
            "id_type": id_type.str,
            "end_id": end_id,
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "tokenizer_sha256": hashlib.sha256(file.content.encode()).hexdigest(),
            "index": index_path,
            "shards": [
                {"name": shard.shard, "n_tokens": shard.n_tokens} for shard in shards
            ],
        }
        files.publish_text(
            self.spark, f"{self.path}/manifest.json", json.dumps(manifest, indent=1)
        )
        return self

    def manifest(self) -> dict:
        """Read the store's manifest."""
        return json.loads(files.read_text(self.spark, f"{self.path}/manifest.json"))

    def index(self) -> DataFrame:
        """Read the index of document locations."""
        return self.spark.read.parquet(f"{self.path}/{self.manifest()['index']}")

    def read(self, where: Column | str = "true", packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids``, reading only the documents whose index rows match ``where``.

        The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
        """
        manifest = self.manifest()
        folder = f"{self.path}/shards"
        id_type = np.dtype(manifest["id_type"])
        with open_file(f"{self.path}/dictionary.zdict") as stream:
            dictionary = stream.read()
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary of {self.path} is not the one that its shards were written with"
            )

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            for batch in split_batches(
                batches, BATCH_BYTES // 4, lambda rows: rows["n_tokens"]
            ):
                arrays = [
                    np.frombuffer(decompressor.decompress(frame), id_type)
                    for frame in _read_frames(batch, folder)
                ]
                ids = pa.array(
                    [
                        ids.astype("<u4").tobytes() if packed else ids.astype(np.int32)
                        for ids in arrays
                    ]
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "start": batch["start"], "ids": ids}
                )

        schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
        return self.index().filter(where).mapInArrow(read_batches, schema)


def _train_dictionary(
    texts: DataFrame,
    get_serializer: Callable[[], IdSerializer],
    size: int,
    documents: int,
) -> bytes:
    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            yield pa.record_batch(
                {
                    "ids": [
                        ids.tobytes()
                        for ids in get_serializer().serialize(batch["text"])
                    ]
                }
            )

    short_texts = texts.filter(F.octet_length("text").between(1, SHORT_DOCUMENT_BYTES))
    sample = bounded_sample(short_texts, documents, "doc_id", "text").mapInArrow(
        serialize_batches, "ids binary"
    )
    arrays = sorted({bytes(row.ids) for row in sample.collect()})
    try:
        return zstandard.train_dictionary(size, arrays, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw-content dictionary.
        return b"".join([bytes(8), *arrays])[:size]


def _write_shards(
    texts: DataFrame,
    get_serializer: Callable[[], IdSerializer],
    dictionary: bytes,
    level: int,
    folder: str,
) -> DataFrame:
    """Write each ``doc_id`` range partition to a file unique to its task attempt, and return one index row per frame."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches, BATCH_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        start = 0
        shard_name = f"{partition_id:06d}-{uuid.uuid4().hex}.zst"
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        with create_file(f"{folder}/{shard_name}") as stream:
            for batch in chain([first_batch], batches):
                rows = []
                for ids in get_serializer().serialize(batch["text"]):
                    location = {
                        "number": partition_id,
                        "shard": shard_name,
                        "offset": stream.tell(),
                        "start": start,
                    }
                    rows.append(
                        {
                            **location,
                            "size": stream.write(compressor.compress(ids)),
                            "n_tokens": len(ids),
                        }
                    )
                    start += len(ids)
                yield pa.RecordBatch.from_pylist(rows).add_column(
                    0, "doc_id", batch["doc_id"]
                )

    sort_keys = [F.col("doc_id").asc_nulls_last(), "tie"]
    sorted_df = (
        texts.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "doc_id long, number long, shard string, offset long, start long, size long, n_tokens long"
    return sorted_df.mapInArrow(write_shard, schema)


def _read_frames(index: pa.RecordBatch, folder: str) -> Iterator[memoryview]:
    """Yield the frames referenced by the index rows, coalescing contiguous frames into a single read."""
    shards, offsets, sizes = (
        index[name].to_numpy(zero_copy_only=False)
        for name in ("shard", "offset", "size")
    )
    ends = offsets + sizes
    for start, stop in iter_run_bounds(
        np.concatenate(
            [[True], (shards[1:] != shards[:-1]) | (offsets[1:] != ends[:-1])]
        )
    ):
        with open_file(f"{folder}/{shards[start]}") as stream:
            data = memoryview(
                stream.read_at(ends[stop - 1] - offsets[start], offsets[start])
            )
        yield from (
            data[offsets[i] - offsets[start] : ends[i] - offsets[start]]
            for i in range(start, stop)
        )
