"""Tests for the encoder against full-text tokenization, and for lossless token file round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rallyline.llm import queries
from rallyline.llm.token_files import TokenFiles, pack_planes, unpack_planes
from rallyline.llm.token_ids import Encoder
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents, stored


def load_encoders(filename):
    """Return a tokenizer file's Encoder and a reference function that tokenizes a full text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return (
        Encoder.read(path),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def any_encoders(request):
    return load_encoders(request.param)


def reference_token_stream(rows, encode):
    """Yield each row's document ID, start offset and token IDs in token file order."""

    def sort_key(row):
        return row[0] is not None, row[0], zlib.crc32((row[1] or "").encode())

    start = 0
    for doc_id, text in sorted(rows, key=sort_key):
        ids = [*encode(text or ""), 2]
        yield doc_id, start, np.array(ids, "<u4")
        start += len(ids)


text_fragments = st.sampled_from(
    [*" \n\t'.,!asé1\xa0 　\x1c\x85日", "'ll", "<|endoftext|>"]
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(text_fragments, max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_deduplicated_word_encoding_matches_full_text_tokenization(any_encoders, texts):
    encoder, reference_encode = any_encoders
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize("bit_planes", [False, True])
@pytest.mark.parametrize("count", [1, 13, 5000])
def test_pack_and_unpack_planes_round_trip(bit_planes, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, np.uint32)
    assert unpack_planes(pack_planes(ids, bit_planes), count).tolist() == ids.tolist()


def test_unused_high_planes_compress_to_negligible_size():
    ids = np.random.default_rng(1).integers(0, 50_000, 10_000)
    assert sum(map(len, pack_planes(ids)[2:])) < 100


@pytest.mark.parametrize("bit_planes", [False, True])
def test_edge_case_rows_round_trip_across_chunks_and_partitions(
    spark, tmp_path, bit_planes
):
    encoder, reference_encode = load_encoders("byte_bpe_50k.json")
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        make_edge_case_documents(spark),
        encoder,
        2,
        chunk_ids=997,
        bit_planes=bit_planes,
    )
    expected = list(reference_token_stream(EDGE_CASE_ROWS, reference_encode))
    actual = values(files.documents(), "start", "doc_id", "n_tokens", "ids")
    assert actual == [
        (start, doc_id, len(ids), ids.tobytes()) for doc_id, start, ids in expected
    ]

    stream = np.concatenate([ids for _, _, ids in expected])
    starts, sizes = zip(*values(files.index(), "start", "n_ids"), strict=True)
    assert [0, *np.cumsum(sizes)] == [*starts, len(stream)] and max(sizes) == 997
    token_slice = [
        token for _, ids in values(files.stretch(150, 12_000)) for token in ids
    ]
    assert token_slice == stream[150:12_000].tolist()


def test_empty_input_produces_empty_token_files(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, []), load_encoders("byte_bpe_50k.json")[0], 2)
    assert files.documents().isEmpty() and files.stretch(0, 5).isEmpty()


def test_round_trip_report_has_offset_and_checksum_for_every_document(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(small_dir, "documents")]
    stream = reference_token_stream(rows, load_encoders("byte_bpe_50k.json")[1])
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids)) for doc_id, start, ids in stream
    ]
    assert values(queries.token_file_round_trip(spark, small_dir)) == expected
