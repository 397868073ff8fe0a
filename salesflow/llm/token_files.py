"""Read and write token ids in parallel as binary files of patched frame-of-reference (PFOR) blocks.

File layout (little-endian):

    blocks        see `salesflow.llm.pfor`; all except the last hold `BLOCK_IDS` ids
    block index   uint64 byte offset of each block, followed by the end offset of the last
    doc ids       int64 per document
    doc offsets   uint64 token offset of each document, followed by the total token count
    footer        uint64 block count, uint64 document count, and the 8-byte `MAGIC`

Each task attempt writes its own files. A Parquet manifest committed by Spark lists only files from
successful attempts, so a lost executor can leave an orphaned file but cannot corrupt the result.
Tasks access the folder through PyArrow: a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from salesflow.llm.pfor import BLOCK_IDS, pack_blocks, unpack_blocks
from salesflow.llm.ragged import to_list_array, lengths_to_offsets
from salesflow.llm.tasks import Columns, map_batches, iter_text_chunks, text_or_empty
from salesflow.llm.tokenizer import (
    DEFAULT_TOKENIZER,
    Encoder,
    load_encoder,
    broadcast_vocabulary,
)
from salesflow.operators.windows import SLICE, running_sum, sliced_window
from salesflow.settings import shuffle_partitions
from salesflow.storage.filesystem import qualify_path

MAGIC = b"PFORIDS1"

_FOOTER_DTYPE = np.dtype([("blocks", "<u8"), ("documents", "<u8"), ("magic", "S8")])
_FILE_METADATA_SCHEMA = (
    "file string, part int, file_no int, first_doc_id bigint, last_doc_id bigint, "
    "n_documents bigint, n_ids bigint, n_bytes bigint"
)
_CHUNK_BYTES = 1 << 22
_IDS_PER_READ = 1 << 20

_EncodedChunk = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    end_id: int = 0,
    percentile: float = 90,
    ids_per_file: int = 1 << 26,
    tokenizer_path: str | None = None,
) -> None:
    """Encode each full `text`, append `end_id`, and write the ids in ascending `doc_id` order.

    `folder` must not already contain a manifest. Each block uses the bit width that fits
    `percentile` percent of its values. Files roll over at a document boundary after approximately
    `ids_per_file` ids.

    A null text is treated as empty and produces only `end_id`. Rows with duplicate doc_ids are all
    written, ordered by text hash. Rows with a null doc_id cannot be looked up and are dropped.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    if not 0 < percentile <= 100 or not 0 <= end_id < 2**31 or ids_per_file < 1:
        raise ValueError(
            "expected 0 < percentile <= 100, a 31-bit end_id and file_ids >= 1"
        )
    folder = qualify_path(documents_df.sparkSession, folder)
    vocabulary = broadcast_vocabulary(
        documents_df.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        encoded_chunks = _encode_chunks(
            load_encoder(vocabulary.value), batches, end_id, ids_per_file
        )
        for file_number, chunks in groupby(encoded_chunks, key=lambda chunk: chunk[0]):
            file_name = (
                f"blocks/{partition_id:06d}-{file_number:04d}-{uuid4().hex}.pfor"
            )
            file_stats = _write_file(f"{folder}/{file_name}", chunks, percentile)
            yield [
                [value] for value in (file_name, partition_id, file_number, *file_stats)
            ]

    sorted_df = (
        documents_df.select(col("doc_id").cast("bigint"), "text")
        .dropna(subset="doc_id")
        .repartitionByRange("doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .select("doc_id", text_or_empty())
    )
    map_batches(sorted_df, write_partition, _FILE_METADATA_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its doc_id range, counts and `start` (global token offset)."""
    manifest_df = (
        spark.read.schema(_FILE_METADATA_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumn(SLICE, col("part"))
    )
    cumulative_df = sliced_window(
        manifest_df, [], ["file_no"], start=running_sum("n_ids")
    )
    return cumulative_df.withColumn("start", col("start") - col("n_ids")).drop(SLICE)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, `start` (global token offset) and token `ids`."""

    def build_id_lists(ids: np.ndarray, offsets: np.ndarray) -> Columns:
        return [to_list_array(ids.astype(np.int32), offsets)]

    return _read_documents(spark, folder, build_id_lists, "ids array<int>")


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, `start`, `n_tokens` and `ids_crc32` to verify stored files.

    The checksum is the CRC-32 of the unpacked ids as little-endian unsigned 32-bit integers.
    """

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> Columns:
        ids_by_document = np.split(ids.astype("<u4", copy=False), offsets[1:-1])
        return np.diff(offsets), list(map(zlib.crc32, ids_by_document))

    return _read_documents(
        spark, folder, compute_checksums, "n_tokens bigint, ids_crc32 bigint"
    )


def _read_documents(
    spark: SparkSession,
    folder: str,
    build_columns: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Unpack all files in chunks of documents, calling `build_columns(ids, offsets)` per chunk."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenFile(f"{folder}/{entry['file']}") as file:
                chunk_starts = np.unique(
                    file.offsets[:-1] // _IDS_PER_READ, return_index=True
                )[1]
                for start, end in zip(
                    chunk_starts, [*chunk_starts[1:], len(file.doc_ids)]
                ):
                    offsets = file.offsets[start : end + 1]
                    columns = build_columns(
                        file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield file.doc_ids[start:end], entry["start"] + offsets[
                        :-1
                    ], *columns

    # Each manifest row is tiny but represents a whole file, so partitions must not be coalesced.
    num_partitions = shuffle_partitions(spark)
    files_df = (
        read_manifest(spark, folder).select("file", "start").repartition(num_partitions)
    )
    return map_batches(
        files_df, read_partition, f"doc_id bigint, start bigint, {schema}"
    )


class TokenFile:
    """Random-access token file reader. Document `doc_ids[i]` spans `offsets[i]:offsets[i + 1]`."""

    def __init__(self, location: str):
        filesystem, path = _resolve_location(location)
        self._file = filesystem.open_input_file(path)
        footer_offset = self._file.size() - _FOOTER_DTYPE.itemsize
        footer = np.frombuffer(
            self._file.read_at(_FOOTER_DTYPE.itemsize, footer_offset), _FOOTER_DTYPE
        )[0]
        if footer["magic"] != MAGIC:
            self._file.close()
            raise ValueError(f"not a complete token file: {location}")
        num_blocks = int(footer["blocks"])
        num_documents = int(footer["documents"])
        index_size = 8 * (num_blocks + 1 + 2 * num_documents + 1)
        index = np.frombuffer(
            self._file.read_at(index_size, footer_offset - index_size), "<i8"
        )
        self._starts, self.doc_ids, self.offsets = np.split(
            index, [num_blocks + 1, -num_documents - 1]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [start, stop), reading only the blocks needed."""
        first_block = start // BLOCK_IDS
        end_block = -(-stop // BLOCK_IDS)
        block_offsets = self._starts[first_block : end_block + 1]
        data = np.frombuffer(
            self._file.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]),
            np.uint8,
        )
        ids = unpack_blocks(data, block_offsets[:-1] - block_offsets[0])
        return ids[start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS]

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style location (not percent-encoded) to a PyArrow filesystem and path."""
    uri = location if location.startswith("/") else quote(location, "/:@")
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def _encode_chunks(
    encoder: Encoder, batches: Iterator[pa.RecordBatch], end_id: int, ids_per_file: int
) -> Iterator[_EncodedChunk]:
    """Yield (file number, doc ids, lengths, token ids) for each chunk of documents."""
    total_ids = 0
    for chunk in iter_text_chunks(batches, min(_CHUNK_BYTES, ids_per_file)):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        yield total_ids // ids_per_file, chunk["doc_id"].to_numpy().copy(), np.diff(
            offsets
        ) + 1, ids
        total_ids += len(ids)


def _write_file(
    location: str, chunks: Iterable[_EncodedChunk], percentile: float
) -> tuple[int, ...]:
    """Stream chunks to a file; return its first and last doc_id and document, id and byte counts."""
    filesystem, path = _resolve_location(location)
    filesystem.create_dir(path.rpartition("/")[0])
    doc_ids, lengths, block_sizes = [], [], []
    with filesystem.open_output_stream(path) as file:

        def write_blocks(ids: np.ndarray) -> None:
            data, sizes = pack_blocks(ids, percentile)
            file.write(data)
            block_sizes.append(sizes)

        buffered_ids = np.empty(0, np.uint32)
        for _, chunk_doc_ids, chunk_lengths, ids in chunks:
            doc_ids.append(chunk_doc_ids)
            lengths.append(chunk_lengths)
            ids = np.append(buffered_ids, ids)
            full_blocks, buffered_ids = np.split(ids, [len(ids) - len(ids) % BLOCK_IDS])
            write_blocks(full_blocks)
        write_blocks(buffered_ids)

        doc_ids, lengths, block_sizes = map(
            np.concatenate, (doc_ids, lengths, block_sizes)
        )
        for index in (
            lengths_to_offsets(block_sizes),
            doc_ids,
            lengths_to_offsets(lengths),
        ):
            file.write(index.astype("<i8"))
        file.write(
            np.array((len(block_sizes), len(doc_ids), MAGIC), _FOOTER_DTYPE).tobytes()
        )
        return doc_ids[0], doc_ids[-1], len(doc_ids), lengths.sum(), file.tell()
