"""Tests for SimHash fingerprints, the Hamming index and benchmark matching against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from rallyline.llm import queries
from rallyline.llm.decontamination import WINDOW_SIZES, Decontaminator
from rallyline.llm.simhash import HammingIndex, window_fingerprints
from tests.compare import assert_same_rows, get_query_plan, values
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    stored,
)


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def shingles(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force_contaminated_pairs(rows, items, threshold=0.8):
    """Yield (doc_id, item_id, containment) for each pair that meets the threshold.

    Containment is the fraction of the item's shingle weight found anywhere in the document.
    """
    item_shingles = {text: shingles(text) for _, text in items}
    shingle_counts = Counter(
        shingle for shingle_set in item_shingles.values() for shingle in shingle_set
    )
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, item_text in items:
            if matched_weight := sum(
                1 / shingle_counts[shingle]
                for shingle in item_shingles[item_text] & doc_shingles
            ):
                containment = round(
                    matched_weight
                    / sum(
                        1 / shingle_counts[shingle]
                        for shingle in item_shingles[item_text]
                    ),
                    9,
                )
                if containment >= threshold:
                    yield doc_id, item_id, containment


@pytest.mark.parametrize("sizes", [WINDOW_SIZES, (23,)], ids=["all", "one"])
def test_fingerprint_is_bitwise_majority_of_window_hashes(spark, sizes):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 60)
    hashes_df = spark.createDataFrame([(hashes.tolist(),), ([],)], "hashes array<long>")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    expected = [
        (
            start,
            size,
            np.packbits(2 * bits[start : start + size].sum(0) > size).view(np.int64)[0],
        )
        for start in range(0, 60, 3)
        for size in sizes
        if start + size <= 60
    ]
    fingerprints_df = window_fingerprints(hashes_df, sizes, stride=3)
    assert values(fingerprints_df, "start", "size", "fingerprint") == expected
    # The JVM does not JIT-compile methods of 8,000 bytes or more.
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)",
                    get_query_plan(fingerprints_df, "codegen"),
                ),
            )
        )
        < 6000
    )


@pytest.mark.parametrize("index", [HammingIndex(7, 4), HammingIndex(3, 2)], ids=str)
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(spark, index):
    rng = random.Random(1)
    indexed_fingerprint = -(2**62) + 12345
    flipped_bits = [rng.sample(range(64), n % 12) for n in range(600)]
    probes = [
        (
            n,
            11,
            indexed_fingerprint
            ^ int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64)),
        )
        for n, bits in enumerate(flipped_bits)
    ]
    indexed_df = spark.createDataFrame(
        [(11, indexed_fingerprint), (15, 0)], "size int, fingerprint long"
    )
    windows_df = spark.createDataFrame(
        [*probes, (-1, 11, 0)], "n int, size int, fingerprint long"
    )
    actual = set(values(index.search(windows_df, index.entries(indexed_df)), "n"))
    assert actual == {
        (n,) for n, bits in enumerate(flipped_bits) if len(bits) <= index.radius
    }


def test_matches_equal_brute_force_for_multi_block_benchmark(spark):
    template = generate_text(99, 20)
    items = [
        (n, generate_text(100 + n, size))
        for n, size in enumerate([13, 14, 22, 37, 60, 150])
    ]
    items += [(10 + n, f"{template} {generate_text(110 + n, 9)}") for n in range(5)] + [
        (20, items[2][1])
    ]
    passages = [template]
    for seed, (_, item_text) in enumerate(items):
        words = item_text.split()
        passages += [
            item_text,
            ",\n".join(words).upper(),
            replace_random_words(item_text, seed, 1),
            replace_random_words(item_text, seed, 5),
        ]
        passages += [
            " ".join(words[len(words) // 10 :]),
            " ".join(words[: len(words) // 2]),
        ]
    rows = [
        (n, f"{generate_text(n, n % 7)} {text} {generate_text(-n, n % 3)}")
        for n, text in enumerate(passages)
    ]
    decontaminator = Decontaminator(benchmark(spark, items), max_entries=20_000)
    matches_df = decontaminator.matches(documents(spark, rows))
    expected = list(brute_force_contaminated_pairs(rows, items))
    assert len(expected) > 3 * len(items)
    assert_same_rows(values(matches_df), expected)


def test_detects_mixed_length_items_at_every_offset(spark):
    items = [
        (size, " ".join(f"w{size}x{n}" for n in range(size)))
        for size in [*range(1, 15), 40]
    ]
    rows = [
        (
            10 * size + offset,
            f"{generate_text(size, offset)} {text} {generate_text(-size, offset % 2)}",
        )
        for size, text in items
        for offset in range(5)
    ]
    matches_df = Decontaminator(benchmark(spark, items)).matches(documents(spark, rows))
    assert values(matches_df) == [(doc_id, doc_id // 10, 1.0) for doc_id, _ in rows]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_matches_equal_brute_force_for_truncated_and_edited_copies_at_every_offset(
    spark, threshold
):
    # The benchmark items and their modified copies are synthetic.
    items = [
        (size, generate_text(200 + size, size))
        for size in [9, 12, 15, 16, 19, 24, 27, 44]
    ]
    items += [(100 + n, f"{generate_text(99, 40)} ask{n} about{n}") for n in range(200)]
    passages = [" ".join(text.split()[-6:]) for _, text in items[-3:]]
    for size, text in items[:8]:
        words = text.split()
        variants = [
            part
            for n_trimmed in (1, 2, 4)
            for part in (words[n_trimmed:], words[:-n_trimmed])
        ]
        for pos in (size // 3, size // 2):
            variants += [
                [*words[:pos], "extra", *words[pos + n_replaced :]]
                for n_replaced in (0, 1)
            ]
            variants += [
                words[: pos + n_repeated] + words[pos:] for n_repeated in (1, 4)
            ]
            variants += [[*words[:pos], generate_text(pos, 100), *words[pos:]]]
        passages += map(" ".join, variants)
    rows = list(
        enumerate("a " * offset + text for text in passages for offset in range(4))
    )
    decontaminator = Decontaminator(benchmark(spark, items), threshold=threshold)
    actual = values(decontaminator.matches(documents(spark, rows)))
    expected = list(brute_force_contaminated_pairs(rows, items, threshold))
    assert len(actual) == len(expected) > len(rows) / 2
    assert_same_rows(actual, expected)


def test_flag_handles_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, "..."),
        (None, "One"),
        *((n, generate_text(3, 4)) for n in (5, 4, 4)),
    ]
    flagged_df = Decontaminator(benchmark(spark, items)).flag(
        make_edge_case_documents(spark)
    )
    expected = {"one": (True, 1, None, 1.0), generate_text(3): (True, 2, 4, 1.0)}
    for row in collect_edge_case_results(flagged_df, "item_id"):
        actual = tuple(
            row[name] for name in ("contaminated", "n_items", "item_id", "similarity")
        )
        assert actual == expected.get(row["text"], (False, 0, None, 0.0))


def test_no_matches_when_either_table_is_empty(spark):
    rows = [(1, generate_text(1, 12))]
    flagged_df = Decontaminator(benchmark(spark, [])).flag(documents(spark, rows))
    assert values(flagged_df, "contaminated") == [(False,)]
    assert Decontaminator(benchmark(spark, rows)).flag(documents(spark, [])).isEmpty()


def test_benchmark_contamination_query_matches_brute_force(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(medium_dir, "documents")]
    items = [(row["item_id"], row["text"]) for row in stored(medium_dir, "benchmark")]
    contaminated_ids = {
        doc_id for doc_id, _, _ in brute_force_contaminated_pairs(rows, items)
    }
    actual = values(
        queries.benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
    )
    assert contaminated_ids and actual == [
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in rows
    ]
