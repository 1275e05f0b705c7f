"""Link similar sets within groups of any size, without materialising all pairs.

Sets are compared in tiles of bounded size. A task compares a tile's sets with a matrix product and
returns a spanning forest of the matches. Groups too large for one tile take three exact steps:

1. Prune sets that have too many unique features to reach the threshold.
2. Split the remaining sets into blocks and replicate the pivot, the group's most representative
   set, to each block. This connects a large cluster of near-duplicates in linear time.
3. Compare across blocks only for unmatched sets: those not connected to the pivot in their block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rallyline.llm import arrays
from rallyline.llm.components import label_local_components
from rallyline.llm.frames import attach
from rallyline.session import get_parallelism
from rallyline.sources.folders import Workspace

_NUM_SALTS = 64
_MAX_MATRIX_CELLS = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class JaccardLinker:
    """Links sets whose Jaccard similarity is at least ``threshold``.

    ``features`` maps an array of payloads to the number of distinct 64-bit features per payload and
    a flat array of those features. A block holds about ``block_sets`` sets or ``block_features``
    features, and a tile holds at most two blocks.
    """

    features: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    threshold: float
    block_sets: int = 512
    block_features: int = 500_000

    def forest(
        self, members_df: DataFrame, payloads_df: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return materialised edges (a, b) spanning the within-group similarity graph.

        ``members_df`` has (group, node, size) rows; ``payloads_df`` has one (node, payload) per node.
        """
        scratch = Workspace(members_df.sparkSession, "links", workspace.root)
        enriched_df = scratch.materialise(
            self._with_totals(members_df).join(payloads_df, "node"), "members"
        )
        is_oversized = col("blocks") > 1
        load, oversized_load = enriched_df.agg(
            F.sum(self._load), F.sum(when(is_oversized, self._load))
        ).first()
        roots_df = self._compare(enriched_df.filter(~is_oversized), load or 0)
        if oversized_load:
            candidates_df = scratch.materialise(
                self._hopeful(enriched_df.filter(is_oversized)), "hopeful"
            )
            block_roots_df = scratch.materialise(
                self._around_pivots(candidates_df, oversized_load), "pivoted"
            )
            roots_df = roots_df.union(block_roots_df).union(
                self._with_strays(candidates_df, block_roots_df, oversized_load)
            )
        edges_df = roots_df.selectExpr("node AS a", "root AS b").filter("a <> b")
        return scratch.materialise(edges_df, "edges")

    @property
    def _load(self) -> Column:
        """The fraction of a block's capacity that a member uses."""
        return greatest(col("size") / self.block_features, lit(1 / self.block_sets))

    def _with_totals(self, members_df: DataFrame) -> DataFrame:
        """Add each group's block count (``blocks``) and minimum set size (``least_size``).

        Drops singleton groups and deduplicates groups with identical members.
        """
        salted_df = members_df.withColumn("salt", pmod(F.hash("node"), lit(_NUM_SALTS)))
        salts_expr = (
            f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> bit_get(salts, salt) = 1)"
        )
        totals_df = (
            salted_df.groupBy("group")
            .agg(
                count("*").alias("count"),
                bit_xor(xxhash64("node")).alias("roster"),
                bit_or(expr("shiftleft(1L, salt)")).alias("salts"),
                _block_count(self._load).alias("blocks"),
                F.min("size").alias("least_size"),
            )
            .filter("count > 1")
            .groupBy("count", "roster", "salts", "blocks", "least_size")
            .agg(F.min("group").alias("group"))
            .selectExpr(
                "group", "blocks", "least_size", f"explode({salts_expr}) AS salt"
            )
        )
        # Force a sort-merge join: broadcasting the members would put a whole group in one task.
        return salted_df.join(totals_df.hint("merge"), ["group", "salt"]).drop("salt")

    def _hopeful(self, oversized_df: DataFrame) -> DataFrame:
        """Keep members whose similarity upper ``bound``, from shared features, meets the threshold."""
        unique_counts_df = (
            oversized_df.select("node", "payload")
            .repartition(get_parallelism(oversized_df.sparkSession), "node")
            .distinct()
            .mapInArrow(self._holders, "feature long, node long, holders long")
            .groupBy("feature")
            .agg(F.sum("holders").alias("holders"), F.min("node").alias("node"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(count("*").alias("lonely"))
        )
        num_unique = coalesce("lonely", lit(0))
        num_shared = col("size") - num_unique
        return (
            oversized_df.join(unique_counts_df, "node", "left")
            .withColumn(
                "bound", num_shared / (num_unique + greatest("least_size", num_shared))
            )
            .filter(col("bound") >= self.threshold - _ROUNDING_TOLERANCE)
            .select("group", "node", "size", "bound", "payload")
        )

    def _around_pivots(self, candidates_df: DataFrame, load: float) -> DataFrame:
        """Compare sets within blocks. ``load`` also bounds the number of oversized groups."""
        groups_df = candidates_df.groupBy(col("group").alias("key")).agg(
            _block_count(self._load).alias("blocks"),
            F.max(struct("bound", xxhash64("payload"), "node"))["node"].alias("pivot"),
        )
        tiles_expr = "if(node = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
        blocked_df = attach(
            candidates_df, col("group"), groups_df, col("node"), table_rows=load
        )
        # A single block is compared exhaustively, so treat all its members as reaching the pivot.
        is_pivot = expr("node = pivot OR blocks = 1")
        return self._compare(blocked_df, load, explode(expr(tiles_expr)), is_pivot)

    def _with_strays(
        self, candidates_df: DataFrame, block_roots_df: DataFrame, load: float
    ) -> DataFrame:
        """Compare each block of sets not connected to the pivot with every block in its group."""
        unmatched_df = block_roots_df.filter("NOT reaches_pivot").selectExpr(
            "group", "node", "true AS is_stray"
        )
        flagged_df = candidates_df.join(unmatched_df, ["group", "node"], "left").fillna(
            False, ["is_stray"]
        )
        groups_df = flagged_df.groupBy(col("group").alias("key")).agg(
            _block_count(when(col("is_stray"), self._load).otherwise(0)).alias(
                "strays"
            ),
            _block_count(when(~col("is_stray"), self._load).otherwise(0)).alias(
                "others"
            ),
        )
        block_expr = "if(is_stray, 0, strays) + pmod(xxhash64(node), if(is_stray, strays, others))"
        paired_blocks_expr = "sequence(0, strays + if(is_stray, others, 0) - 1)"
        tiles_expr = f"transform({paired_blocks_expr}, x -> shiftleft(least(x, block), 32) + greatest(x, block))"
        blocked_df = (
            attach(flagged_df, col("group"), groups_df, col("node"), table_rows=load)
            .filter("strays > 0")
            .withColumn("block", expr(block_expr))
        )
        return self._compare(blocked_df, math.inf, explode(expr(tiles_expr)))

    def _compare(
        self,
        members_df: DataFrame,
        load: float,
        tile: Column | int = 0,
        is_pivot: Column | bool = False,
    ) -> DataFrame:
        """Return the smallest node in each member's connected component per tile, as ``root``.

        Tiles are sent to Python in packs of about half a block to amortise small groups' overhead.
        """
        num_partitions = get_parallelism(members_df.sparkSession)
        num_packs = math.ceil(min(2 * load + 8 * num_partitions, 1 << 62))
        return (
            members_df.withColumn("tile", lit(tile))
            .select("group", "tile", "node", "payload", lit(is_pivot).alias("is_pivot"))
            .withColumn("pack", pmod(xxhash64("group", "tile"), lit(num_packs)))
            .repartition(num_partitions, "pack")
            .groupBy("pack")
            .applyInArrow(
                lambda pack: self._compare_pack(pack),
                "group long, node long, root long, reaches_pivot boolean",
            )
        )

    def _compare_pack(self, pack: pa.Table) -> pa.Table:
        pack = pack.sort_by([(name, "ascending") for name in ("group", "tile", "node")])
        counts, features = self._features_of(pack["payload"].combine_chunks())
        offsets = arrays.lengths_to_offsets(counts)
        tile_starts = arrays.find_run_starts(
            pack["group"].to_numpy(), pack["tile"].to_numpy()
        )
        roots = np.arange(len(pack))
        for start, end in pairwise([*tile_starts, len(pack)]):
            src, dst = find_similar_pairs(
                counts[start:end],
                features[offsets[start] : offsets[end]],
                self.threshold,
            )
            roots[start:end] = start + label_local_components(end - start, src, dst)
        reaches_pivot = np.isin(roots, roots[pack["is_pivot"].to_numpy()])
        return pa.table(
            [pack["group"], pack["node"], pack["node"].take(roots), reaches_pivot],
            ["group", "node", "root", "reaches_pivot"],
        )

    def _holders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each batch's distinct features with their node count and first containing node."""
        for batch in batches:
            counts, features = self._features_of(batch["payload"])
            distinct, first_indices, node_counts = np.unique(
                features, return_index=True, return_counts=True
            )
            nodes = np.repeat(batch["node"].to_numpy(), counts)[first_indices]
            yield pa.record_batch(
                {"feature": distinct, "node": nodes, "holders": node_counts}
            )

    def _features_of(self, payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts, features = zip(
            *map(self.features, arrays.iter_text_slices(payloads)), strict=True
        )
        return np.concatenate(counts), np.concatenate(features).view(np.int64)


def find_similar_pairs(
    counts: np.ndarray, features: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of the sets in a tile whose exact Jaccard similarity meets the threshold."""
    feature_ids = pc.dictionary_encode(pa.array(features)).indices.to_numpy()
    is_shared = np.bincount(feature_ids) > 1
    shared_indices = np.flatnonzero(is_shared[feature_ids])
    rows = np.repeat(np.arange(len(counts)), counts)[shared_indices]
    columns = (np.cumsum(is_shared) - 1)[feature_ids[shared_indices]]
    num_columns = is_shared.sum()
    overlap = np.zeros((len(counts), len(counts)))
    chunk_size = _MAX_MATRIX_CELLS // len(counts)
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(counts), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    return np.nonzero(
        overlap
        >= (threshold - _ROUNDING_TOLERANCE) * (counts[:, None] + counts - overlap)
    )


def _block_count(load: Column) -> Column:
    """Return the number of blocks the load needs. Summing integers keeps retries deterministic."""
    return ceil(F.sum(ceil(load * (1 << 20))) / (1 << 20))
