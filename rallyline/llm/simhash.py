"""Sliding-window SimHash fingerprints and multi-index Hamming search as Spark expressions.

Each bit of a window's fingerprint is a majority vote over its feature hashes. The 64 counters are
bit-sliced: slice j holds bit j of every counter, and hashes are accumulated with carry-save
adders. This costs five bitwise operations per feature and runs in Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, get, lit

# Maximum number of features accumulated per step.
_STEP = 8


def window_fingerprints(
    df: DataFrame, window_sizes: Sequence[int], stride: int
) -> DataFrame:
    """Return one row per window of ``hashes``, with its ``start``, ``size`` and ``fingerprint``.

    ``window_sizes`` must be odd. A window of each size starts at every multiple of ``stride``.
    Windows with the same start share counters, so the cost is that of the largest size alone.
    """
    window_sizes = sorted(window_sizes)
    starts_sql = f"sequence(0, greatest(size(hashes) - {window_sizes[0]}, 0), {stride})"
    passthrough_cols = [*(f"`{column}`" for column in df.columns), "start"]
    df = df.selectExpr("*", f"explode({starts_sql}) AS start")
    slices: list[str] = []
    majority_cols: list[str] = []
    for begin, end in pairwise(
        sorted({0, *window_sizes, *range(_STEP - 1, window_sizes[-1], _STEP)})
    ):
        addends = [
            f"coalesce(get(hashes, start + {offset}), 0L)"
            for offset in range(begin, end)
        ]
        for bit in range(end.bit_length()):
            sum_sql, addends = _bit_adder_sql(slices[bit : bit + 1] + addends)
            slices[bit : bit + 1] = [sum_sql]
            # Alias reused values to avoid duplicating common subexpressions in the SQL.
            if len(addends) > 1 or bit == end.bit_length() - 1:
                aliased_exprs = [
                    *_alias_expressions(slices, "slice"),
                    *_alias_expressions(addends, "carry"),
                ]
                df = df.selectExpr(*passthrough_cols, *majority_cols, *aliased_exprs)
                slices = _make_aliases(slices, "slice")
                addends = _make_aliases(addends, "carry")
        if end in window_sizes:
            majority_cols.append(f"majority_{end}")
            df = df.selectExpr(
                "*",
                f"{_count_at_least_sql(slices, end // 2 + 1)} AS {majority_cols[-1]}",
            )
    fingerprints_sql = (
        f"posexplode(array({', '.join(majority_cols)})) AS (rank, fingerprint)"
    )
    return (
        df.selectExpr(*passthrough_cols, fingerprints_sql)
        .withColumn("size", coalesce(get(lit(window_sizes), "rank"), lit(0)))
        .filter("start + size <= size(hashes)")
        .drop("rank")
    )


@dataclass(frozen=True)
class HammingIndex:
    """Finds all fingerprint pairs within Hamming distance ``radius`` using multi-index hashing.

    If two fingerprints differ in at most ``radius`` bits, at least one of their blocks differs in
    at most ``radius // blocks`` bits. The index therefore stores every such variant of each block,
    and the query side only needs an exact lookup per block.
    """

    radius: int = 7
    blocks: int = 4

    def __post_init__(self) -> None:
        if self.blocks not in (2, 4, 8):
            raise ValueError("A fingerprint is cut into 2, 4 or 8 blocks.")

    @property
    def variants(self) -> list[int]:
        """All XOR masks that flip at most ``radius // blocks`` bits of a block."""
        bit_masks = [1 << bit for bit in range(64 // self.blocks)]
        flip_counts = range(self.radius // self.blocks + 1)
        return [
            sum(flipped)
            for count in flip_counts
            for flipped in combinations(bit_masks, count)
        ]

    def entries(self, fingerprints: DataFrame) -> DataFrame:
        """Index rows by ``size`` and ``fingerprint``, with blocks * variants entries per row."""
        flip_mask = explode(lit(self.variants).cast("array<long>"))
        return (
            self._with_slots(fingerprints)
            .withColumn("flipped", flip_mask)
            .withColumn("slot", col("slot").bitwiseXOR(col("flipped")))
            .withColumnRenamed("fingerprint", "indexed_fingerprint")
            .drop("size", "flipped")
        )

    def search(self, windows: DataFrame, index_df: DataFrame) -> DataFrame:
        """Join windows to same-size index entries within ``radius``, once per matching block."""
        return (
            self._with_slots(windows)
            .join(index_df, "slot")
            .filter(f"bit_count(fingerprint ^ indexed_fingerprint) <= {self.radius}")
            .drop("slot")
        )

    def _with_slots(self, df: DataFrame) -> DataFrame:
        """Explode by block, packing window size, block index and bits into join key ``slot``."""
        width = 64 // self.blocks
        bits_sql = (
            f"shiftrightunsigned(fingerprint, block * {width}) & {(1 << width) - 1}L"
        )
        join_key = F.expr(
            f"shiftleft(size * {self.blocks}L + block, {width}) | ({bits_sql})"
        )
        block_index = explode(lit(list(range(self.blocks))))
        return (
            df.withColumn("block", block_index)
            .withColumn("slot", join_key)
            .drop("block")
        )


def _bit_adder_sql(addends: list[str]) -> tuple[str, list[str]]:
    """Build SQL that adds one-bit values, returning the sum bit and the carry bits."""
    sum_sql, carries = addends[0], []
    for pair in batched(addends[1:], 2):
        pair_xor = f"({' ^ '.join(pair)})"
        carry = f"({pair_xor} & {sum_sql})"
        carries.append(f"(({' & '.join(pair)}) | {carry})" if len(pair) == 2 else carry)
        sum_sql = f"({pair_xor} ^ {sum_sql})"
    return sum_sql, carries


def _make_aliases(exprs: list[str], prefix: str) -> list[str]:
    return [f"{prefix}_{i}" for i in range(len(exprs))]


def _alias_expressions(exprs: list[str], prefix: str) -> list[str]:
    return [
        f"{expr} AS {alias}"
        for expr, alias in zip(exprs, _make_aliases(exprs, prefix), strict=True)
    ]


def _count_at_least_sql(slices: list[str], min_count: int) -> str:
    """Build SQL for a mask of the bit positions whose count is at least ``min_count``."""
    mask_sql = "-1L"
    for bit, slice_col in enumerate(slices):
        mask_sql = f"({slice_col} {'&' if min_count >> bit & 1 else '|'} {mask_sql})"
    return mask_sql
