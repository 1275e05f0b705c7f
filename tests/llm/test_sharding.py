"""Tests for splitter selection against a full sort, and for shard invariants."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from rallyline.llm import queries
from rallyline.llm.sharding import assign_shards, find_splitters, write_shards
from tests.compare import get_query_plan, records, values
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    stored,
)


def shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_zero_tolerance_splitters_match_nearest_full_sort_boundaries(spark):
    rng = np.random.default_rng(1)
    keys = sorted({*rng.integers(-(2**62), 2**62, 100).tolist(), *range(-50, 200)})
    sizes = rng.integers(1, 100, len(keys)).tolist()
    sizes_df = spark.createDataFrame(
        zip(keys, sizes, strict=True), "key long, size long"
    )
    cumulative_sizes = [0, *accumulate(sizes)]
    for i, splitter in enumerate(
        find_splitters(sizes_df.coalesce(2).cache(), 7, 0), start=1
    ):
        target = cumulative_sizes[-1] * i / 7
        assert abs(splitter.size - target) == min(
            abs(size - target) for size in cumulative_sizes
        )
        assert (splitter.size, splitter.last) == (
            cumulative_sizes[splitter.rows],
            keys[splitter.rows - 1],
        )


def test_splits_large_duplicate_group_and_colocates_small_groups(spark):
    texts = ["hot " * 40] * 1500 + [generate_text(n // 2, 30) for n in range(3000)]
    rows = records(
        assign_shards(documents(spark, list(enumerate(texts))), 6, tolerance=0.005)
    )
    sizes = shard_sizes(rows)
    assert max(sizes.values()) <= 1.02 * min(sizes.values()) and len(sizes) == 6
    text_shard_pairs = {
        (row["text"], row["shard"]) for row in rows if row["doc_id"] >= 1500
    }
    assert len(text_shard_pairs) == 1500


@pytest.mark.parametrize("shards", [1, 50])
def test_assigns_slot_to_every_edge_case_row(spark, shards):
    rows = collect_edge_case_results(
        assign_shards(make_edge_case_documents(spark), shards), "size", "shard"
    )
    assert all(row["size"] == len((row["text"] or "").encode()) + 16 for row in rows)
    assert shard_sizes(rows).keys() <= set(range(shards))
    assert assign_shards(documents(spark, []), shards).isEmpty()


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    corpus_df = documents(spark, [(n, generate_text(n)) for n in range(200)])
    write_shards(assign_shards(corpus_df, 2), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_corpus_shards_are_balanced_with_single_shuffle(spark, medium_dir):
    sharded_df = queries.balanced_shards(spark, medium_dir)
    assert get_query_plan(sharded_df).count("Exchange") == 1
    texts = [
        (row["doc_id"], row["text"].encode()) for row in stored(medium_dir, "documents")
    ]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert values(sharded_df, "doc_id", "size", "text_crc32") == expected
    sizes = shard_sizes(records(sharded_df))
    max_doc_size = max(size for _, size, _ in expected)
    assert all(
        abs(sizes[shard] - sum(sizes.values()) / 40) <= max_doc_size
        for shard in range(40)
    )
