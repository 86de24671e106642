"""Compressed binary storage for token ids, with random access to individual documents.

A shard's ids are split into fixed-size blocks. Each block is transposed into *planes*: the
lowest byte (or bit) of every id, then the next, and so on. High planes are nearly constant and low
planes have different distributions, so each is compressed separately with Zstandard. ::

    <folder>/ids/<shard>-<attempt>.planes   frames: one per plane, block by block
                                            chunk index: each frame's start offset, plus the final end offset
                                            trailer: number of ids, block size, plane width and count
    <folder>/documents/                     Parquet: each document's file, offset and length
    <folder>/shards/                        Parquet, written last: each file's global token offset

All integers are little-endian. Each task attempt writes a uniquely named file and only committed
attempts appear in the tables, so a lost executor at worst leaves an orphaned file.
"""

from __future__ import annotations

import math
import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake import schemas
from climalake.llm.arrays import lengths_to_offsets, iter_slices, iter_text_slices
from climalake.llm.tokenizing import ID_TYPE, Encoder, broadcast_encoder
from climalake.session import shuffle_partitions, create_small_dataframe
from climalake.sources.files import qualify_path

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<QIBB8s"
_OFFSET_TYPE = np.dtype("<u8")

_SHARD_SCHEMA = schemas.struct(
    file=schemas.TEXT, ids_before=schemas.LONG, n_ids=schemas.LONG
)

# Read bucket size, in ids. Documents that start in the same bucket of a file are read by one task.
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class Layout:
    """Layout of a transposed block: ``n_planes`` planes, each holding ``plane_bits`` (1 or 8) bits of every id."""

    block_size: int
    plane_bits: int
    n_planes: int

    def to_planes(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        for plane in range(self.n_planes):
            values = (ids >> (plane * self.plane_bits)).astype(np.uint8)
            yield np.packbits(values & 1) if self.plane_bits == 1 else values

    def from_planes(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        ids = np.zeros(n_ids, ID_TYPE)
        for plane, content in enumerate(planes):
            values = np.frombuffer(content, np.uint8)
            values = (
                np.unpackbits(values, count=n_ids) if self.plane_bits == 1 else values
            )
            ids |= values.astype(ID_TYPE) << (plane * self.plane_bits)
        return ids


class ShardWriter:
    """Writer for a single shard file. Only the last block may be shorter than the block size."""

    def __init__(self, stream: pa.NativeFile, layout: Layout, level: int) -> None:
        self.n_ids = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._frame_sizes: list[int] = []

    def append(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(
            ids, [len(ids) - len(ids) % self._layout.block_size]
        )
        for block in full_blocks.reshape(-1, self._layout.block_size):
            self._write_block(block)

    def finish(self) -> None:
        if len(self._pending):
            self._write_block(self._pending)
        layout = self._layout
        trailer = struct.pack(
            _TRAILER_FORMAT,
            self.n_ids,
            layout.block_size,
            layout.plane_bits,
            layout.n_planes,
            _MAGIC,
        )
        self._stream.write(
            lengths_to_offsets(self._frame_sizes).astype(_OFFSET_TYPE).tobytes()
            + trailer
        )

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            self._frame_sizes.append(
                self._stream.write(self._compressor.compress(plane))
            )


class ShardReader:
    """Random-access reader for a shard file. Decompresses only the blocks that cover the requested range."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        index_end = file.size() - trailer_size
        if index_end < 0 or not (
            trailer := file.read_at(trailer_size, index_end)
        ).endswith(_MAGIC):
            raise ValueError("not a complete file of token ids")
        self.n_ids, *layout_fields, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        self.layout = Layout(*layout_fields)
        n_frames = math.ceil(self.n_ids / self.layout.block_size) * self.layout.n_planes
        index_size = (n_frames + 1) * _OFFSET_TYPE.itemsize
        self._frame_bounds = np.frombuffer(
            file.read_at(index_size, index_end - index_size), _OFFSET_TYPE
        ).tolist()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_block: dict[int, np.ndarray] = {}

    def read(self, start: int, count: int) -> np.ndarray:
        if start < 0 or count < 1 or start + count > self.n_ids:
            raise IndexError(
                f"cannot read {count} ids from {start}: the file has {self.n_ids}"
            )
        block_size = self.layout.block_size
        end = start + count
        block_indices = range(start // block_size, (end - 1) // block_size + 1)
        return np.concatenate(
            [
                self._block(i)[max(start - i * block_size, 0) : end - i * block_size]
                for i in block_indices
            ]
        )

    def _block(self, block_index: int) -> np.ndarray:
        if block_index not in self._last_block:
            block_size = self.layout.block_size
            n_planes = self.layout.n_planes
            offsets = self._frame_bounds[
                block_index * n_planes : (block_index + 1) * n_planes + 1
            ]
            chunk = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = (
                chunk[start - offsets[0] : end - offsets[0]]
                for start, end in pairwise(offsets)
            )
            planes = [self._decompressor.decompress(frame) for frame in frames]
            self._last_block = {
                block_index: self.layout.from_planes(
                    planes, min(block_size, self.n_ids - block_index * block_size)
                )
            }
        return self._last_block[block_index]


def _ids_uri(spark: SparkSession, folder: str) -> str:
    return quote(qualify_path(spark, f"{folder}/ids"), safe="/:@")


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    *,
    encoder: Callable[[], Encoder],
    uri: str,
    end_id: int,
    block_size: int,
    plane_bits: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    max_id = max(1, end_id, *encoder().tokenizer.get_vocab().values())
    layout = Layout(block_size, plane_bits, math.ceil(max_id.bit_length() / plane_bits))
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.planes"
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    with file_system.open_output_stream(f"{folder}/{file_name}") as stream:
        writer = ShardWriter(stream, layout, level)
        for batch in chain([first_batch], batches):
            for rows in iter_text_slices(batch["text"]):
                ids, offsets = encoder().ids(batch["text"][rows], end_id)
                locations = {
                    "file_start": writer.n_ids + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                writer.append(ids)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "file": [file_name] * (len(offsets) - 1),
                        **locations,
                    }
                )
        writer.finish()


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    block_size: int = 1 << 16,
    plane_bits: int = 8,
    level: int = 3,
) -> None:
    """Encode each document, append ``end_id``, and write the token ids to a new folder in ``doc_id`` order.

    Documents are range-partitioned, with one shard per partition. ``plane_bits`` is 8 for byte planes or 1
    for bit planes; ``level`` is the Zstandard compression level. Executors access the folder through
    pyarrow, which supports shared mounts, HDFS and the common object stores.

    Null or empty text produces only ``end_id``, and long texts can span any number of blocks. Null document
    ids sort last. Rows with the same ``doc_id`` are all written, ordered by text hash. Other columns
    are ignored, and empty input produces a readable, empty dataset. The write fails if the folder already
    contains token files.
    """
    if plane_bits not in (1, 8) or block_size < 1:
        raise ValueError("plane_bits must be 1 or 8, and block_size positive")
    spark = documents.sparkSession
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_documents = (
        documents.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_shard = partial(
        _write_shard,
        encoder=broadcast_encoder(spark, tokenizer_path),
        uri=_ids_uri(spark, folder),
        end_id=end_id,
        block_size=block_size,
        plane_bits=plane_bits,
        level=level,
    )
    location_schema = f"doc_id {dict(sorted_documents.dtypes)['doc_id']}, file string, file_start long, n_tokens long"
    sorted_documents.mapInArrow(write_shard, location_schema).write.parquet(
        f"{folder}/documents"
    )
    shard_sizes = sorted(
        spark.read.parquet(f"{folder}/documents")
        .groupBy("file")
        .agg(F.sum("n_tokens"))
        .collect()
    )
    shard_offsets = accumulate((n_ids for _, n_ids in shard_sizes), initial=0)
    shards = [
        (file, ids_before, n_ids)
        for (file, n_ids), ids_before in zip(shard_sizes, shard_offsets, strict=False)
    ]
    create_small_dataframe(spark, shards, _SHARD_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/shards"
    )


def _read_documents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for batch in batches:
        row_offset = 0
        for file_name, file_group in groupby(batch["file"].to_pylist()):
            locations = batch.slice(row_offset, len(list(file_group)))
            row_offset += len(locations)
            with file_system.open_input_file(f"{folder}/{file_name}") as file:
                reader = ShardReader(file)
                for rows in iter_slices(
                    lengths_to_offsets(locations["n_tokens"].to_numpy()), _IDS_PER_READ
                ):
                    sub_batch = locations[rows]
                    id_arrays = map(
                        reader.read,
                        sub_batch["file_start"].to_pylist(),
                        sub_batch["n_tokens"].to_pylist(),
                    )
                    serialized_ids = pa.array(
                        [ids.tobytes() for ids in id_arrays], pa.binary()
                    )
                    yield sub_batch.select(["doc_id", "start"]).append_column(
                        "ids", serialized_ids
                    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset across all files) and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers. Corrupt or truncated files raise an error.
    """
    locations = spark.read.parquet(f"{folder}/documents").join(
        spark.read.parquet(f"{folder}/shards"), "file"
    )
    # Set the partition count explicitly to prevent AQE coalescing: these rows are small but expensive to process.
    n_partitions = shuffle_partitions(spark)
    return (
        locations.select(
            "doc_id",
            "file",
            "file_start",
            "n_tokens",
            F.expr("ids_before + file_start").alias("start"),
        )
        .repartition(n_partitions, "file", F.floor(F.col("file_start") / _IDS_PER_READ))
        .sortWithinPartitions("start")
        .mapInArrow(
            partial(_read_documents, _ids_uri(spark, folder)),
            f"doc_id {dict(locations.dtypes)['doc_id']}, start long, ids binary",
        )
    )
