"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged into one tree, with node statistics aggregated in Spark.
Template boilerplate repeated on every page has low entropy, while authored content varies:

- *Content importance* is 1 minus the mean entropy of a node's texts across pages containing it.
- *Presentation importance* is the entropy of the parent node's child layouts across pages.

Node importance is a weighted average of the two, scaled per page by semantic markup because
rotating adverts and menus vary as much as articles do. Low-importance branches are pruned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    ln,
    lower,
    regexp_extract,
    struct,
    try_divide,
    xxhash64,
)

from rallyline.llm import html_blocks
from rallyline.llm.frames import (
    make_arrow_udf,
    attach,
    limit_arrow_batches,
    unique_column_name,
    text_or_empty,
)
from rallyline.llm.html_blocks import Block
from rallyline.sources.folders import Workspace, materialise

# Observation kinds per page and node: text presence, each distinct text, and the parent's layout.
_HAS_TEXT, _TEXT, _LAYOUT = range(3)
_OBSERVATIONS_SCHEMA = "host string, node long, kind long, feature long, chars long"

# Text in an unscored node may be boilerplate, so down-weight it when comparing markup roles.
_UNMEASURED_WEIGHT = 0.25


@dataclass(frozen=True)
class StyleTree:
    """Scores a site's DOM nodes and removes boilerplate.

    A node is scored if it has text on at least ``min_pages`` pages and on at least ``min_share``
    times as many as the host's most frequent node; others have importance 1. The presentation
    weight is 1 - ``attenuation`` ^ layouts, capped at 0.5. Blocks below ``threshold`` are removed.
    """

    threshold: float = 0.35
    attenuation: float = 0.9
    min_pages: int = 3
    min_share: float = 0.001

    def importance(
        self, pages: DataFrame, html_col: str = "html", url_col: str = "url"
    ) -> DataFrame:
        """Return host, node, pages, content, presentation and importance for each scored node."""
        spark = pages.sparkSession
        limit_arrow_batches(spark)
        observations = (
            pages.select(
                _extract_host(url_col).alias("host"),
                text_or_empty(html_col).alias("html"),
            )
            .filter("host <> ''")
            .mapInArrow(_extract_node_observations, _OBSERVATIONS_SCHEMA)
        )
        n, chars = col("n"), col("chars")
        node_stats = (
            observations.groupBy("host", "node", "kind", "feature")
            .agg(count("*").alias("n"), F.max(chars).alias("chars"))
            .groupBy("host", "node", "kind")
            .agg(
                count("*").alias("features"),
                F.sum(n).alias("pages"),
                F.min("feature").alias("parent"),
                (F.sum(n * ln(n)) / F.sum(n)).alias("log_n_by_page"),
                try_divide(F.sum(chars * ln(n)), F.sum(chars)).alias("log_n_by_char"),
            )
        )
        with Workspace(spark, "style-tree") as workspace:
            node_stats = workspace.materialise(node_stats, "summaries")
            return materialise(self._scored(node_stats), "importance")

    def extract(
        self,
        pages: DataFrame,
        html_col: str = "html",
        url_col: str = "url",
        key: str = "page_id",
    ) -> DataFrame:
        """Add a ``text`` column with each page's main-content blocks, space-separated and in order.

        Null HTML or a page with no main text yields an empty string. Pages are scored on markup
        alone if they have no host, or if the host has too few or only identical pages. ``key`` is
        only used to spread large hosts across tasks. Duplicate rows get identical text.
        """
        node_scores = self.importance(pages, html_col, url_col)
        tree_col = unique_column_name(pages, "site")
        # min_share caps a host's node count at a multiple of its average nodes per page.
        site_trees = (
            node_scores.groupBy(col("host").alias("key"))
            .agg(collect_list(struct("node", "importance")).alias(tree_col))
            .filter(array_max(col(tree_col)["importance"]) >= self.threshold)
        )
        joined = attach(
            pages,
            _extract_host(url_col),
            site_trees,
            xxhash64(key, url_col),
            node_scores.count(),
        )

        def extract_main_texts(html_pages: pa.Array, trees: pa.Array) -> pa.Array:
            pairs = zip(html_pages.to_pylist(), trees.to_pylist(), strict=True)
            texts = [self._main_text(html, tree or []) for html, tree in pairs]
            return pa.array(texts, pa.string())

        extract_udf = make_arrow_udf(pages.sparkSession, extract_main_texts, "string")
        return joined.withColumn(
            "text", extract_udf(text_or_empty(html_col), tree_col)
        ).drop(tree_col)

    def _scored(self, node_stats: DataFrame) -> DataFrame:
        def filter_by_kind(kind: int) -> DataFrame:
            return node_stats.filter(col("kind") == kind)

        # Use the page count as the log base to normalise entropies to [0, 1].
        log_pages = ln(greatest("pages", lit(2)))
        layout_scores = filter_by_kind(_LAYOUT).select(
            xxhash64("host", "node").alias("key"),
            ((ln("pages") - col("log_n_by_page")) / log_pages).alias("presentation"),
            least(1 - F.pow(self.attenuation, "features"), lit(0.5)).alias("weight"),
        )
        by_host = filter_by_kind(_HAS_TEXT).groupBy(col("host").alias("key"))
        max_pages_by_host = by_host.agg(F.max("pages").alias("most"))
        nodes = (
            filter_by_kind(_HAS_TEXT)
            .filter(col("pages") >= self.min_pages)
            .select("host", "node", "parent", "pages")
            .join(
                filter_by_kind(_TEXT).select("host", "node", "log_n_by_char"),
                ["host", "node"],
            )
            .transform(attach, col("host"), max_pages_by_host, col("node"))
            .filter(col("pages") >= self.min_share * col("most"))
            .transform(attach, xxhash64("host", "parent"), layout_scores, col("node"))
            .withColumn("content", 1 - col("log_n_by_char") / log_pages)
        )
        importance = expr("round(weight * presentation + (1 - weight) * content, 9)")
        return nodes.select(
            "host",
            "node",
            "pages",
            "content",
            "presentation",
            importance.alias("importance"),
        )

    def _main_text(self, html: str, tree: list[dict]) -> str:
        node_scores = {entry["node"]: entry["importance"] for entry in tree}
        weighted = _weight_blocks_by_markup(
            html_blocks.extract_blocks(html), node_scores
        )
        return " ".join(
            block.text for block, importance in weighted if importance >= self.threshold
        )


def _weight_blocks_by_markup(
    blocks: list[Block], node_scores: dict[int, float]
) -> Iterator[tuple[Block, float]]:
    """Yield each block not marked as clutter, with its importance adjusted for this page.

    A block's weight is its text length times its importance. A role outweighed by a single branch
    of a more specific role is scaled by their weight ratio. This penalises a line next to an
    article, but not a story next to teasers. An article's own paragraphs are kept even if repeated
    across the site, unless the weight of the text outside the article approaches their length.
    """
    scored_blocks = [
        (block, node_scores.get(block.element.node, 1) * (1 - block.link_share))
        for block in blocks
        if block.element.role != html_blocks.CLUTTER
    ]
    role_weights = defaultdict(float)
    branch_weights = defaultdict(float)
    flow_chars = 0
    for block, importance in scored_blocks:
        element, weight = block.element, len(block.text) * importance
        role_weights[element.role] += (
            weight if element.node in node_scores else weight * _UNMEASURED_WEIGHT
        )
        branch_weights[element.role, element.branch] += weight
        flow_chars += element.in_flow and len(block.text)

    scale_factors = {}
    for role, weight in role_weights.items():
        max_branch_weight = max(
            (w for (other_role, _), w in branch_weights.items() if other_role > role),
            default=0,
        )
        scale_factors[role] = (
            weight / max_branch_weight if weight < max_branch_weight else 1
        )
    non_article_weight = sum(
        weight for role, weight in role_weights.items() if role < html_blocks.ARTICLE
    )
    min_flow_importance = 1 - non_article_weight / max(flow_chars, 1)
    for block, importance in scored_blocks:
        min_importance = min_flow_importance if block.element.in_flow else 0
        yield block, max(importance * scale_factors[block.element.role], min_importance)


def _extract_host(url_col: str) -> Column:
    return lower(regexp_extract(url_col, "://([^/?#]*+)", 1))


def _extract_node_observations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield text, text-presence and layout observations for each node, deduplicated per page."""
    for batch in batches:
        page_indices, rows = [], []
        for page_index, html in enumerate(batch["html"].to_pylist()):
            text_lengths, parents = {}, {}
            for block in html_blocks.extract_blocks(html):
                element = block.element
                text_lengths[element.node, html_blocks.digest(block.text)] = len(
                    block.text
                )
                parents[element.node] = element.parent or element
            layouts = {
                parent.node: " ".join(parent.children) for parent in parents.values()
            }
            rows += [
                (node, _TEXT, digest, chars)
                for (node, digest), chars in text_lengths.items()
            ]
            rows += [
                (node, _HAS_TEXT, parent.node, 0) for node, parent in parents.items()
            ]
            rows += [
                (node, _LAYOUT, html_blocks.digest(tags), 0)
                for node, tags in layouts.items()
            ]
            page_indices += [page_index] * (len(rows) - len(page_indices))
        if rows:
            columns = [
                pa.array(column, pa.int64()) for column in zip(*rows, strict=True)
            ]
            names = ["host", "node", "kind", "feature", "chars"]
            yield pa.record_batch([batch["host"].take(page_indices), *columns], names)
