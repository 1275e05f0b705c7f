"""Test that chunked BPE encoding matches tiktoken on whole texts and round-trips exactly."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from rallyline.llm import bpe, queries
from tests.compare import values
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    stored,
)

# Synthetic fragments whose pre-token boundaries depend on the surrounding text.
FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "l",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\xa0",
    "word",
    "é",
    "🎾",
    "12",
    "!?",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


def whole_text_encoder(vocabulary):
    settings = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("whole", special_tokens={}, **settings).encode_ordinary


@pytest.mark.parametrize(
    ("pattern", "chunk_chars", "overlap_chars"),
    [
        (bpe.SPLIT_PATTERN, 40, 30),
        (bpe.SPLIT_PATTERN, 7, 7),
        (r"\d{1,3}|\p{L}+|(?s:.)", 20, 12),
    ],
    ids=["usual", "seams-fail", "scans-never-in-step"],
)
def test_chunked_encoding_matches_whole_text_encoding(
    spark, vocabulary, pattern, chunk_chars, overlap_chars
):
    rng = random.Random(1)
    vocabulary = bpe.Vocabulary(vocabulary.ranks, pattern)
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in range(150)]
    texts += [
        "1234567" * 30 + " then words " * 9,
        "a" * 200 + " b" * 50,
        "a" + " " * 200 + "b",
    ]
    df = documents(spark, list(enumerate(texts)))
    encoded_df = bpe.encode(
        df, vocabulary, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )
    expected = map(whole_text_encoder(vocabulary), texts)
    assert values(encoded_df, "doc_id", "token_ids") == list(enumerate(expected))


@pytest.mark.parametrize("and_decode", [False, True])
def test_edge_case_documents_round_trip(spark, vocabulary, and_decode):
    encoded_df = bpe.encode(
        make_edge_case_documents(spark), vocabulary, and_decode=and_decode
    )
    decoded_df = encoded_df if and_decode else bpe.decode(encoded_df, vocabulary)
    encode = whole_text_encoder(vocabulary)
    for row in collect_edge_case_results(decoded_df, "token_ids"):
        assert row["token_ids"] == encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_encodes_very_long_whitespace_run(vocabulary):
    text = "a" + "\t" * 1_100_000 + "b"
    token_ids = vocabulary.encode_pieces(pa.array([text]))
    assert vocabulary.decode_ids(token_ids).to_pylist() == [text.encode()]


def test_decode_returns_raw_bytes_and_skips_invalid_ids(vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    token_ids = pa.array(
        [None, [], [lead_byte_id, None, -1, 10**6]], pa.list_(pa.int32())
    )
    assert vocabulary.decode_ids(token_ids).to_pylist() == [b"", b"", b"\xc3"]


def test_round_trip_report_has_digests_for_every_document(
    spark, medium_dir, vocabulary
):
    encode = whole_text_encoder(vocabulary)
    expected = []
    for row in stored(medium_dir, "documents"):
        token_ids = encode(row["text"])
        hash_inputs = (",".join(map(str, token_ids)), row["text"])
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert values(queries.bpe_round_trip(spark, medium_dir)) == expected
