"""Store a corpus as a single compressed stream of token ids, ordered by key.

Ids are split into fixed-size chunks. Each chunk is transposed into byte planes or bit planes, and
each plane is compressed separately with zstandard: the high-order planes are skewed or all zero and
compress far better than whole ids. Chunks are stored in Parquet files so that Spark commits them
atomically on any file system.

``chunks/`` has one part per write task, each covering a contiguous key range. A row holds a chunk's
planes and the key, offset and length of each overlapping document; only a part's last chunk can be
partial. ``index/`` records each chunk's global stream offset, file name and plane sizes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    octet_length,
    reduce,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from rallyline.llm import arrays
from rallyline.llm.frames import broadcast_model, limit_arrow_batches, text_or_empty
from rallyline.llm.token_ids import Encoder
from rallyline.session import get_parallelism

_ROW_GROUP_BYTES = 8 << 20


def pack_planes(
    ids: np.ndarray, bit_planes: bool = False, level: int = 1
) -> list[bytes]:
    """Compress 32-bit ids as 4 byte planes or 32 bit planes, least significant first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if bit_planes:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    compressor = zstandard.ZstdCompressor(level)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def unpack_planes(planes: list[bytes], count: int) -> np.ndarray:
    """Decode ``count`` ids from the output of ``pack_planes``."""
    decompressor = zstandard.ZstdDecompressor()
    rows = np.stack(
        [np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes]
    )
    if len(rows) == 32:
        rows = np.packbits(
            np.unpackbits(rows, axis=1, count=count), axis=0, bitorder="little"
        )
    return np.stack(list(rows), axis=1).view("<u4").ravel()


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes a token stream stored in a directory."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        encoder: Encoder,
        eos_id: int,
        key: str = "doc_id",
        text_col: str = "text",
        chunk_ids: int = 1 << 18,
        bit_planes: bool = False,
    ) -> None:
        """Encode each row, append ``eos_id``, and write the stream ordered by the integer key.

        Null or empty text produces only ``eos_id``. Null keys sort first, ties are broken by the
        CRC-32 of the text, and duplicate rows are preserved. The output directory must be new.
        """
        limit_arrow_batches(self.spark)
        broadcast_encoder = broadcast_model(self.spark, encoder)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packer = _ChunkPacker(chunk_ids, bit_planes)
            for batch in batches:
                ids, offsets = broadcast_encoder.value.encode(batch["text"])
                packer.add(
                    batch["key"],
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                )
                yield from packer.chunks(least_ids=chunk_ids)
            yield from packer.chunks(least_ids=1)

        df = documents.select(col(key).cast("long"), text_or_empty(text_col)).toDF(
            "key", "text"
        )
        (
            df.repartitionByRange(get_parallelism(self.spark), "key", crc32("text"))
            .sortWithinPartitions("key", crc32("text"), "text")
            .mapInArrow(pack_partition, _ChunkPacker.COLUMNS)
            .withColumn("part", spark_partition_id())
            .withColumn("plane_bytes", transform("planes", octet_length))
            .write.option("parquet.block.size", _ROW_GROUP_BYTES)
            .option("parquet.page.size.row.check.min", 1)
            .parquet(f"{self.path}/chunks", compression="none")
        )
        self._build_index().write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Read the chunk index: stream offset (``start``), ``n_ids``, part, file and plane sizes."""
        return self.spark.read.parquet(f"{self.path}/index")

    def documents(self, key: str = "doc_id") -> DataFrame:
        """Read each document's key, ``start``, ``n_tokens``, ``ids`` (little-endian uint32 bytes).

        Only documents that span a chunk boundary are shuffled. A corrupt chunk fails the read.
        """
        limit_arrow_batches(self.spark)
        schema = "key long, start long, place long, ids binary"
        chunks = self._placed_chunks()
        single_chunk_docs = chunks.mapInArrow(
            lambda batches: _extract_document_spans(batches, whole=True), schema
        )
        sorted_spans = sort_array(collect_list(struct("place", "ids")))["ids"]
        multi_chunk_docs = (
            chunks.mapInArrow(
                lambda batches: _extract_document_spans(batches, whole=False), schema
            )
            .groupBy("key", "start")
            .agg(
                reduce(sorted_spans, lit(b""), lambda acc, x: concat(acc, x)).alias(
                    "ids"
                )
            )
        )
        n_tokens = expr("octet_length(ids) DIV 4").alias("n_tokens")
        all_docs = single_chunk_docs.drop("place").unionByName(multi_chunk_docs)
        return all_docs.select(col("key").alias(key), "start", n_tokens, "ids")

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Read the ids at stream offsets ``[start, stop)`` as one (start, ids) row per chunk.

        The index is used to prune parts outside the range.
        """
        limit_arrow_batches(self.spark)
        overlaps = (col("start") < stop) & (col("start") + col("n_ids") > start)
        min_part, max_part = (
            self.index().filter(overlaps).agg(F.min("part"), F.max("part")).first()
        )

        def slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, ids in _unpack_chunks(batches):
                offset = max(start - chunk["start"], 0)
                sliced_ids = ids[offset : stop - chunk["start"]].astype(np.int64)
                yield pa.record_batch(
                    {"start": [chunk["start"] + offset], "ids": [sliced_ids]}
                )

        chunks = self._placed_chunks().filter(
            col("part").between(min_part, max_part) & overlaps
        )
        return chunks.mapInArrow(slice_chunks, "start long, ids array<long>")

    def _chunks(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/chunks")

    def _placed_chunks(self) -> DataFrame:
        part_starts = (
            self.index().groupBy("part").agg(F.min("start").alias("part_start"))
        )
        return _with_stream_offsets(self._chunks(), part_starts)

    def _build_index(self) -> DataFrame:
        file_name = col("_metadata.file_name").alias("file")
        chunks = self._chunks().select(
            "part", "offset", "n_ids", file_name, "plane_bytes"
        )
        totals = chunks.groupBy("part").agg(F.sum("n_ids").alias("total"))
        part_start = F.sum("total").over(Window.orderBy("part")) - col("total")
        index_df = _with_stream_offsets(
            chunks, totals.select("part", part_start.alias("part_start"))
        )
        return index_df.select("start", "n_ids", "part", "file", "plane_bytes")


class _ChunkPacker:
    """Buffers one partition's ids and emits them in chunks. Offsets are partition-relative."""

    COLUMNS = (
        "offset long, n_ids long, checksum long, planes array<binary>, "
        "documents array<struct<key long, offset long, n_tokens long>>"
    )

    def __init__(self, chunk_ids: int, bit_planes: bool):
        self.chunk_ids = chunk_ids
        self.bit_planes = bit_planes
        self.offset = 0
        self.ids = np.zeros(0, np.uint32)
        empty = np.zeros(0, np.int64)
        self.documents = arrays.records(key=empty, offset=empty, n_tokens=empty)

    def add(self, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        offsets = arrays.lengths_to_offsets(lengths)[:-1] + self.offset + len(self.ids)
        new_docs = arrays.records(key=keys, offset=offsets, n_tokens=lengths)
        self.documents = pa.concat_arrays([self.documents, new_docs])
        self.ids = np.concatenate((self.ids, ids))

    def chunks(self, least_ids: int) -> Iterator[pa.RecordBatch]:
        while len(self.ids) >= least_ids:
            ids, self.ids = self.ids[: self.chunk_ids], self.ids[self.chunk_ids :]
            chunk_end = self.offset + len(ids)
            doc_starts = self.documents.field("offset").to_numpy()
            doc_ends = doc_starts + self.documents.field("n_tokens").to_numpy()
            chunk_docs = self.documents[: np.searchsorted(doc_starts, chunk_end)]
            yield pa.record_batch(
                {
                    "offset": [self.offset],
                    "n_ids": [len(ids)],
                    "checksum": [zlib.crc32(ids)],
                    "planes": [pack_planes(ids, self.bit_planes)],
                    "documents": pa.ListArray.from_arrays(
                        [0, len(chunk_docs)], chunk_docs
                    ),
                }
            )
            self.offset, self.documents = (
                chunk_end,
                self.documents[np.searchsorted(doc_ends, chunk_end, "right") :],
            )


def _with_stream_offsets(chunks: DataFrame, part_starts: DataFrame) -> DataFrame:
    """Add each chunk's stream offset as ``start``. ``part_starts`` has one row per write task."""
    joined = chunks.join(broadcast(part_starts), "part")
    return joined.withColumn("start", col("part_start") + col("offset"))


def _unpack_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for chunk in batch.to_pylist():
            ids = unpack_planes(chunk["planes"], chunk["n_ids"])
            if zlib.crc32(ids) != chunk["checksum"]:
                raise ValueError(f"The chunk at id {chunk['start']} is damaged.")
            yield chunk, ids


def _extract_document_spans(
    batches: Iterator[pa.RecordBatch], whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's complete documents if ``whole`` is true, otherwise its partial ones."""
    for chunk, ids in _unpack_chunks(batches):
        documents = chunk["documents"]
        offsets = np.array([document["offset"] for document in documents])
        boundaries = np.append((offsets - chunk["offset"]).clip(0), len(ids))
        is_complete = np.diff(boundaries) == [
            document["n_tokens"] for document in documents
        ]
        spans = {
            "key": pa.array([document["key"] for document in documents], pa.int64()),
            "start": chunk["part_start"] + offsets,
            "place": chunk["start"] + boundaries[:-1],
            "ids": arrays.to_binary_array(ids, boundaries),
        }
        yield pa.record_batch(spans).filter(is_complete == whole)
