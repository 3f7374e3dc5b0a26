"""Token ids stored as Arrow stream files of fixed-length sequences, which a trainer can memory-map.

Documents are concatenated, each terminated by an end token, and split into sequences. Each row holds one sequence:

- `input_ids` and `attention_mask`, both fixed-size lists. The mask is false on padding, which only occurs in the last
  sequence of a file.
- `doc_ids` and `doc_ends`: the documents that end in the sequence, and the position after each one's end token.

The Parquet table `manifest` next to the files lists them in order, with the byte offset of every record batch. Each
task attempt writes to a unique file name, and only attempts that Spark commits are listed, so a lost executor leaves
at worst an orphaned file.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from cartable.llm.corpus import select_keyed_texts, text_bytes
from cartable.llm.tasks import chunk_by_weight, map_rows
from cartable.sources.folders import Folder

MANIFEST_SCHEMA = "shard int, file string, n_tokens long, n_sequences long, batch_sequences int, batch_offsets array<long>"
CACHED_WORDS = 1_350_000
BYTES_AT_ONCE = 2 << 20
WORD_BATCH_SIZE = 256
# Uncached words are encoded in batches, each followed by this rare separator, whose token id marks the word boundary.
WORD_SEPARATOR = " \x01 "
# A tokenizer is treated as whitespace-insensitive if encoding this text whole and word by word gives the same ids.
PROBE_TEXT = " One  two's\tthree,\n\n4 56\r\n(été)\x0b-\x0cend. "


@dataclass(frozen=True)
class TokenLayout:
    """Sequence packing and sharding settings. Each task writes one file from about `shard_bytes` of text."""

    end_id: int
    sequence_length: int = 2048
    batch_sequences: int = 256
    shard_bytes: int = 256 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, layout: TokenLayout
) -> None:
    """Tokenize every text with a `tokenizers` JSON file and write the token ids in ascending `doc_id` order.

    `folder` must be accessible to every executor and must not contain a manifest yet. Null text is treated as empty
    and produces only the end token. Null ids sort first, ties on `doc_id` are broken by text hash, and duplicate rows
    are all written. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, folder).path
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    total_bytes = (
        docs.agg(F.sum(F.length(text_bytes()).cast("long") + 1)).first()[0] or 0
    )
    n_shards = max(
        math.ceil(total_bytes / layout.shard_bytes),
        spark.sparkContext.defaultParallelism,
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if first_row := next(rows, None):
            shard = TaskContext.get().partitionId()
            file_name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.arrows"
            encoder = _Encoder(tokenizer_json, layout.end_id)
            encoded = encoder.encode(chain([first_row], rows))
            n_tokens, offsets = _write_stream(
                f"{folder}/{file_name}", _pack_batches(encoded, encoder.id_type, layout)
            )
            yield shard, file_name, n_tokens, -(
                -n_tokens // layout.sequence_length
            ), layout.batch_sequences, offsets

    # Salt the range key with the input partition id so that even duplicate rows can be spread across shards.
    keyed_df = select_keyed_texts(docs).select(
        "key.*", spark_partition_id().alias("origin"), "text"
    )
    sort_cols = ("doc_id", "text_hash")
    sorted_df = keyed_df.repartitionByRange(
        n_shards, *sort_cols, "origin"
    ).sortWithinPartitions(*sort_cols)
    map_rows(
        sorted_df.select("doc_id", "text"), write_partition, MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, adding `first_token` and `first_sequence`, the totals over all preceding files."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    offset_cols = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(Window.orderBy("shard"))
        - col(f"n_{unit}s")
        for unit in ("token", "sequence")
    }
    return manifest_df.withColumns(offset_cols)


def read_documents(
    spark: SparkSession, folder: str, *, with_ids: bool = False
) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids_crc32`.

    The checksum covers the token ids, including the end token, as little-endian 32-bit integers. Set `with_ids` to
    also return them as `ids`.
    """
    folder = Folder(spark, folder).path

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file_name, start in rows:
            for doc_id, ids in _read_file_documents(f"{folder}/{file_name}"):
                yield doc_id, start, len(ids), zlib.crc32(ids), *(
                    [ids] if with_ids else []
                )
                start += len(ids)

    files_df = read_manifest(spark, folder).select("file", "first_token")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_rows(
        files_df.repartition(max(files_df.count(), 1)), read_partition, schema
    )


class TokenFile:
    """Zero-copy random access to the sequences of one local file, given its manifest row."""

    def __init__(self, folder: str, manifest_row: Row):
        self._listing = manifest_row
        self._bytes = pa.memory_map(f"{folder}/{manifest_row.file}").read_buffer()
        self._schema = pa.ipc.read_schema(self._bytes)

    def __len__(self) -> int:
        return self._listing.n_sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        batch_index, row_index = divmod(
            range(len(self))[index], self._listing.batch_sequences
        )
        batch = pa.ipc.read_record_batch(
            self._bytes.slice(self._listing.batch_offsets[batch_index]), self._schema
        )
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


class _Encoder:
    """Encodes texts as token id bytes, using a per-word cache if the tokenizer is whitespace-insensitive."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
            else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()
        self._divider = self._ids(WORD_SEPARATOR)
        per_word_ids = np.concatenate([self._ids(word) for word in PROBE_TEXT.split()])
        self._by_words = len(self._divider) == 1 and np.array_equal(
            self._ids(PROBE_TEXT), per_word_ids
        )
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """For each `(doc_id, text)` row, yield the `doc_id` and the token id bytes with the end token appended."""
        for chunk in chunk_by_weight(rows, lambda row: len(row[1]) + 64, BYTES_AT_ONCE):
            doc_ids, texts = zip(*chunk)
            encoded = (
                self._word_by_word(texts) if self._by_words else map(self._whole, texts)
            )
            yield from zip(doc_ids, (ids + self._end for ids in encoded))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )

    def _whole(self, text: bytes) -> bytes:
        return self._ids(text.decode(errors="replace")).tobytes()

    def _word_by_word(self, texts: tuple[bytes, ...]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(pa.array(texts).view(pa.string()))
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _ids_of(self, unique_words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each word, encoding and caching any that are not yet cached."""
        positions = pc.index_in(self._known_words, value_set=unique_words)
        hit_positions = positions.drop_null().to_numpy()
        is_miss = np.ones(len(unique_words), bool)
        is_miss[hit_positions] = False
        misses = unique_words.filter(is_miss)
        batches = (
            misses[i : i + WORD_BATCH_SIZE].to_pylist()
            for i in range(0, len(misses), WORD_BATCH_SIZE)
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._each(batch)], pa.binary()
        )
        all_ids = pa.concat_arrays(
            [self._known_ids.filter(positions.is_valid()), new_ids]
        )

        # When the cache overflows, keep the oldest entries, as they tend to be the most frequent words.
        n_retained = (
            CACHED_WORDS if len(positions) <= CACHED_WORDS else CACHED_WORDS // 2
        )
        self._known_words = pa.concat_arrays([self._known_words[:n_retained], misses])
        self._known_ids = pa.concat_arrays([self._known_ids[:n_retained], new_ids])
        return all_ids.take(
            np.argsort(np.concatenate([hit_positions, np.flatnonzero(is_miss)]))
        )

    def _each(self, words: list[bytes]) -> list[bytes]:
        ids = self._ids(
            WORD_SEPARATOR.encode().join([*words, b""]).decode(errors="replace")
        )
        ends = (np.flatnonzero(ids == self._divider[0]) * ids.itemsize).tolist()
        if len(ends) != len(words):
            # A word produced the separator's token id, so fall back to encoding each word separately.
            return [self._whole(word) for word in words]
        id_bytes, item_size = ids.tobytes(), ids.itemsize
        return [
            id_bytes[prev_end + item_size : end]
            for prev_end, end in zip([-item_size, *ends], ends)
        ]


def _pack_batches(
    encoded: Iterable[tuple], id_type: np.dtype, layout: TokenLayout
) -> Iterator[pa.RecordBatch]:
    """Pack encoded documents into record batches. Only the last batch may be partial."""
    capacity = layout.batch_sequences * layout.sequence_length * id_type.itemsize
    buffer, doc_ids, doc_ends = bytearray(), [], []
    for doc_id, ids in encoded:
        buffer += ids
        while len(buffer) > capacity:
            yield _build_record_batch(
                np.frombuffer(buffer[:capacity], id_type),
                doc_ids,
                doc_ends,
                layout.sequence_length,
            )
            del buffer[:capacity]
            doc_ids, doc_ends = [], []
        doc_ids.append(doc_id)
        doc_ends.append(len(buffer) // id_type.itemsize)
    yield _build_record_batch(
        np.frombuffer(buffer, id_type), doc_ids, doc_ends, layout.sequence_length
    )


def _build_record_batch(
    ids: np.ndarray, doc_ids: list[int | None], doc_ends: list[int], length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    sequence_indices, end_positions = np.divmod(
        np.array(doc_ends, np.int64) - 1, length
    )
    offsets = pa.array(
        np.searchsorted(sequence_indices, np.arange(len(padded) // length + 1)),
        pa.int32(),
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), length
            ),
            "doc_ids": pa.ListArray.from_arrays(offsets, pa.array(doc_ids, pa.int64())),
            "doc_ends": pa.ListArray.from_arrays(
                offsets, pa.array(end_positions + 1, pa.int32())
            ),
        }
    )


def _write_stream(uri: str, batches: Iterator[pa.RecordBatch]) -> tuple[int, list[int]]:
    """Write one Arrow stream file and return its token count and the byte offset of each batch."""
    file_system, path = _resolve_file_system(uri)
    file_system.create_dir(path.rpartition("/")[0])
    first_batch = next(batches)
    n_tokens = 0
    offsets = [first_batch.schema.serialize().size]
    with file_system.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_tokens += batch["attention_mask"].values.true_count
            offsets.append(sink.tell())
    return n_tokens, offsets[:-1]


def _read_file_documents(uri: str) -> Iterator[tuple[int | None, np.ndarray]]:
    file_system, path = _resolve_file_system(uri)
    pending_segments: list[np.ndarray] = []
    with file_system.open_input_stream(path) as source:
        for batch in pa.ipc.open_stream(source):
            ids, ends = batch["input_ids"], batch["doc_ends"]
            split_points = (
                ends.value_parent_indices().to_numpy() * ids.type.list_size
                + ends.flatten().to_numpy()
            )
            *segments, remainder = np.split(
                ids.values.to_numpy().astype("<i4"), split_points
            )
            for doc_id, segment in zip(
                batch["doc_ids"].flatten().to_pylist(), segments
            ):
                yield doc_id, np.concatenate([*pending_segments, segment])
                pending_segments = []
            pending_segments.append(remainder)


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop URI to an Arrow file system and path.

    Hadoop leaves local paths unescaped and uses the `s3a` scheme for S3.
    """
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
