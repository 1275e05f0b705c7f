"""Byte-level BPE encoding and decoding, using overlapping chunks to encode long texts.

Splitting inside a pre-token can change the BPE merges, so each chunk is pre-tokenized independently
with an overlap into the next. Once adjacent chunks find a common boundary in the overlap, their
scans are synchronized and the text is split there. The resulting segments are encoded in parallel
and produce the same token IDs as the full text. Texts that fit in a single chunk are encoded
directly, without a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    lag,
    left,
    length,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from rallyline.llm import arrays
from rallyline.llm.frames import (
    make_arrow_udf,
    broadcast_model,
    unique_column_name,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from rallyline.session import get_parallelism

# The GPT-2 pre-tokenizer: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Boundaries this close to the end of a chunk may be truncation artifacts.
_BOUNDARY_MARGIN_CHARS = 4


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which also serve as token IDs, and the pre-tokenization regex.

    The pattern must not use lookbehind, and may use lookahead only after whitespace.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local file that has a base64 token and its rank on each line."""
        with open(path, "rb") as file:
            pairs = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    def encode_pieces(self, segments: pa.Array) -> pa.ListArray:
        """Return token IDs for text segments that start and end at pre-token boundaries."""
        ids = [self._encode(segment) for segment in segments.to_pylist()]
        offsets = arrays.lengths_to_offsets([len(row) for row in ids])
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs into concatenated raw bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < unk_id), flat_ids, unk_id)
        )
        data, offsets = arrays.byte_view(tokens)
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return arrays.to_binary_array(data, offsets[arrays.lengths_to_offsets(lengths)])

    def boundaries(self, chunk: str) -> list[int]:
        """Return candidate split offsets found by scanning from the start of the chunk.

        Offsets after whitespace are excluded because trailing whitespace tokenizes differently.
        """
        max_safe_end = len(chunk) - _BOUNDARY_MARGIN_CHARS
        ends = (match.end() for match in regex.finditer(self.pattern, chunk))
        return [
            end for end in ends if end <= max_safe_end and not chunk[end - 1].isspace()
        ]

    def _encode(self, segment: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(segment, disallowed_special=())
        except ValueError:
            # The built-in splitter overflows its stack at about a million whitespace characters.
            tokens = regex.findall(self.pattern, segment)
            return np.concatenate(
                [self._unsplit.encode_ordinary(token) for token in tokens]
            )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._merger(self.pattern)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._merger("(?s).+")

    def _merger(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table from token ID to bytes, with a trailing empty entry for unknown IDs."""
        tokens = [b""] * (max(self.ranks.values()) + 2)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.large_binary())

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ranks, self.pattern)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    key_col: str = "doc_id",
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    and_decode: bool = False,
) -> DataFrame:
    """Encode each text into a ``token_ids`` column, without special tokens.

    Null and empty texts produce no IDs. ``key_col`` is only used to distribute identical texts
    across tasks, so it may contain nulls or duplicates; each input row is returned once. Chunk
    sizes do not affect the result. ``and_decode`` also adds the output of ``decode``, without
    requiring a second Python worker per task.
    """
    if not _BOUNDARY_MARGIN_CHARS < overlap_chars <= chunk_chars:
        raise ValueError(
            f"The overlap must be above {_BOUNDARY_MARGIN_CHARS} and at most a chunk."
        )
    spark = documents.sparkSession
    vocab_bc = broadcast_model(spark, vocabulary)
    encode_udf = make_text_udf(
        spark, lambda batch: vocab_bc.value.encode_pieces(batch), "array<int>"
    )

    def encode_and_decode(batch: pa.Array) -> pa.StructArray:
        ids = vocab_bc.value.encode_pieces(batch)
        return arrays.records(token_ids=ids, decoded=vocab_bc.value.decode_ids(ids))

    def find_overlap_boundaries(chunks: pa.Array) -> pa.StructArray:
        boundaries = [
            np.array(vocab_bc.value.boundaries(chunk), np.int32)
            for chunk in chunks.to_pylist()
        ]
        return arrays.records(
            head=pa.array([ends[ends < overlap_chars] for ends in boundaries]),
            tail=pa.array(
                [ends[ends > chunk_chars] - chunk_chars for ends in boundaries]
            ),
        )

    boundary_udf = make_text_udf(
        spark, find_overlap_boundaries, "head array<int>, tail array<int>"
    )
    content = text_or_empty(text_col)
    id_col = unique_column_name(documents, "document")
    document_id = concat_ws(":", col(key_col).cast("string"), sha2(content, 256))
    needs_chunking = length(content) > chunk_chars
    long_docs = documents.filter(needs_chunking).withColumn(id_col, document_id)
    texts = long_docs.select(col(id_col).alias("document"), content.alias("text"))
    segments = _realign_chunks(_chunks(texts, chunk_chars, overlap_chars), boundary_udf)
    ordered_ids = sort_array(collect_list(struct("piece", "ids")))["ids"]
    assembled = (
        segments.withColumn("ids", encode_udf("text"))
        .groupBy(col("document").alias(id_col))
        .agg(flatten(ordered_ids).alias("token_ids"))
    )
    long_docs = (
        long_docs.drop("token_ids").join(assembled.hint("merge"), id_col).drop(id_col)
    )
    short_docs = documents.filter(~needs_chunking)
    if not and_decode:
        return short_docs.withColumn("token_ids", encode_udf(content)).unionByName(
            long_docs
        )
    round_trip_udf = make_text_udf(
        spark, encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return with_struct_fields(short_docs, round_trip_udf(content)).unionByName(
        decode(long_docs, vocabulary)
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a ``decoded`` column.

    Null lists, null IDs and unknown IDs produce no bytes. The result is binary because a token
    sequence may end in the middle of a multi-byte character.
    """
    spark = df.sparkSession
    vocab_bc = broadcast_model(spark, vocabulary)
    decode_udf = make_arrow_udf(
        spark, lambda batch: vocab_bc.value.decode_ids(batch), "binary"
    )
    return df.withColumn("decoded", decode_udf(ids_col))


def _chunks(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Split texts into chunks with a ``body`` and an ``overlap`` into the next, and repartition."""
    bodies = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)

    def build_chunk(body: Column, index: Column) -> Column:
        overlap = substring(get("bodies", index + 1), 1, overlap_chars)
        return struct(
            index.alias("chunk"), body.alias("body"), overlap.alias("overlap")
        )

    return (
        texts.select("document", bodies.alias("bodies"))
        .select("document", inline(transform("bodies", build_chunk)))
        .repartition(get_parallelism(texts.sparkSession), "document", "chunk")
        .dropDuplicates(["document", "chunk"])
    )


def _realign_chunks(
    chunks: DataFrame, boundary_udf: Callable[[Column], Column]
) -> DataFrame:
    """Regroup chunks into numbered segments split at synchronized pre-token boundaries.

    A chunk's scan is only trusted once it synchronizes with a trusted scan of the previous chunk.
    If adjacent chunks share no boundary, e.g. inside a pre-token longer than the overlap, the rest
    of the document stays in one segment.
    """
    window = Window.partitionBy("document").orderBy("chunk")
    common_boundary = array_min(
        array_intersect(lag("scan.tail").over(window), "scan.head")
    )
    is_synchronized = bool_and(col("cut").isNotNull()).over(window)
    offset = col("cut")

    def build_part(segment_index: Column, text: Column) -> Column:
        return struct(segment_index.alias("piece"), text.alias("text"))

    parts = array(
        build_part(col("cuts") - 1, left("body", offset)),
        build_part(col("cuts"), substr("body", offset + 1)),
    )
    ordered_texts = sort_array(collect_list(struct("chunk", "text")))["text"]
    return (
        chunks.withColumn("scan", boundary_udf(concat_ws("", "body", "overlap")))
        .withColumn("cut", when(col("chunk") == 0, 0).otherwise(common_boundary))
        .withColumn("cut", when(is_synchronized, offset))
        .withColumns(
            {"cuts": count("cut").over(window), "cut": coalesce(offset, lit(0))}
        )
        .select("document", "chunk", inline(parts))
        .filter("text <> ''")
        .repartition(get_parallelism(chunks.sparkSession), "document", "piece")
        .groupBy("document", "piece")
        .agg(array_join(ordered_texts, "").alias("text"))
    )
