"""Rule-based URL filtering, with a path-template tree as the fallback when no rule matches.

Each host's paths form a tree. Segments that vary between pages become wildcards, sibling branches
with similar label distributions are merged, and a template is rejected if the blocked fraction of
its labelled URLs reaches a purity threshold. A few labels thus generalise to all URLs with the
same path pattern.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from rallyline.llm.frames import attach, unique_column_name
from rallyline.sources.folders import Workspace, materialise

ALLOW, BLOCK = "allow", "block"

# Hexadecimal ids and UUIDs.
_OPAQUE_ID_PATTERN = r"(?i)(?<![0-9a-z])[0-9a-f][0-9a-f-]{15,}+"
# Number of bands for binning the blocked rate. Siblings can merge only within the same band.
_PURITY_BANDS = 5
# Above this chi-squared value (5% level, one degree of freedom) a branch differs from its band.
_CHI_SQUARED_THRESHOLD = 3.84


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}.")

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Learns URL path templates and scores their purity.

    A segment stays literal if it occurs at that depth in at least ``min_support`` URLs and
    ``min_share`` of the host's URLs. This also limits a node to 1 / ``min_share`` + 1 children.
    Purity is the blocked fraction of a template's labelled URLs, with a pseudocount of
    ``smoothing`` added to each label.
    """

    min_support: int = 3
    min_share: float = 0.001
    smoothing: float = 1.0
    reject_purity: float = 0.8

    def learn(self, patterns: DataFrame) -> DataFrame:
        """Return the ``template`` and ``purity`` for each ``key`` in a table of path patterns.

        The input also needs ``host``, ``shape`` and the counts ``urls``, ``labelled`` and
        ``blocked``.
        """
        with Workspace(patterns.sparkSession, "url-tree") as workspace:
            # Materialise these DataFrames because each is read several times.
            patterns = workspace.materialise(patterns, "shapes")
            segments = workspace.materialise(self._generalised_steps(patterns), "steps")
            templates = patterns.join(self._templates(segments), "key")
            templates = workspace.materialise(templates, "templates")
            return materialise(self._with_purity(templates), "url-templates")

    def _templates(self, segments: DataFrame) -> DataFrame:
        named_segments = attach(
            segments,
            _key("parent", "segment"),
            self._branch_names(segments),
            col("key"),
        )
        return named_segments.groupBy("key").agg(
            array_join(_collect_by_depth("name"), "/").alias("template")
        )

    def _with_purity(self, templates: DataFrame) -> DataFrame:
        join_key = _key("host", "template")
        blocked = F.sum("blocked")
        labelled = F.sum("labelled")
        purity = try_divide(blocked + self.smoothing, labelled + 2 * self.smoothing)
        purities = templates.groupBy(join_key.alias("key")).agg(purity.alias("purity"))
        return attach(templates, join_key, purities, col("key")).select(
            "key", "template", "purity"
        )

    def _generalised_steps(self, patterns: DataFrame) -> DataFrame:
        """Explode patterns into one row per depth with ``segment`` ("*" if rare) and ``parent``."""
        exploded = posexplode(split("shape", "/")).alias("depth", "segment")
        segments = patterns.select(
            "key", "host", "urls", "labelled", "blocked", exploded
        )
        support = segments.groupBy("host", "depth", "segment").agg(
            F.sum("urls").alias("support")
        )
        host_totals = patterns.groupBy(col("host").alias("key")).agg(
            F.sum("urls").alias("total")
        )
        segment_key = _key("host", "depth", "segment")
        literals = (
            support.filter(col("support") >= self.min_support)
            .transform(attach, col("host"), host_totals, segment_key)
            .filter(col("support") >= self.min_share * col("total"))
            .select(segment_key.alias("key"), col("segment").alias("literal"))
        )
        paths = (
            attach(segments, segment_key, literals, col("key"))
            .withColumn("segment", expr("if(segment = '', '', coalesce(literal, '*'))"))
            .repartition("key")
        )
        # Identify a node by its host, its depth and a combined hash of its ancestor segments.
        depth_window = Window.partitionBy("key").orderBy("depth")
        ancestor_window = depth_window.rowsBetween(Window.unboundedPreceding, -1)
        ancestor_hash = bit_xor(xxhash64("depth", "segment")).over(ancestor_window)
        return paths.withColumn("parent", _key("host", "depth", ancestor_hash))

    def _branch_names(self, segments: DataFrame) -> DataFrame:
        """Return each branch's ``name``: its segment, or e.g. ``{es|fr}`` for merged siblings.

        Unlabelled branches merge only with each other, as there is no evidence that they resemble
        the labelled ones.
        """
        labelled = col("labelled")
        blocked = col("blocked")
        branches = (
            segments.groupBy("parent", "segment")
            .agg(F.sum(labelled).alias("labelled"), F.sum(blocked).alias("blocked"))
            .repartition("parent")
            .withColumn(
                "band", F.round(try_divide(blocked, labelled) * (_PURITY_BANDS - 1))
            )
        )
        band_window = Window.partitionBy("parent", "band")
        pooled_rate = try_divide(
            F.sum(blocked).over(band_window), F.sum(labelled).over(band_window)
        )
        expected = labelled * pooled_rate
        chi_squared = try_divide(
            (blocked - expected) ** 2, expected * (1 - pooled_rate)
        )
        branches = branches.withColumn(
            "is_alike", coalesce(chi_squared, lit(0)) <= _CHI_SQUARED_THRESHOLD
        )
        similar_segments = sort_array(
            collect_list(when(col("is_alike"), col("segment"))).over(band_window)
        )
        alternatives = array_join(F.slice("alike", 1, 4), "|")
        merged_name = concat(
            lit("{"), alternatives, expr("if(size(alike) > 4, '|...}', '}')")
        )
        name = when(col("is_alike") & (size("alike") > 1), merged_name).otherwise(
            col("segment")
        )
        return branches.withColumn("alike", similar_segments).select(
            _key("parent", "segment").alias("key"), name.alias("name")
        )


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` (without query string or fragment).

    Both are empty for a null URL or one without "://". Nothing else is normalised.
    """

    def extract_group(group: int) -> Column:
        return coalesce(regexp_extract(url, "://([^/?#]*+)([^?#]*+)", group), lit(""))

    host = translate(extract_group(1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": extract_group(2)})


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a (rule, verdict) struct for the longest matching rule, or null if none matches.

    Ties are broken by the longer host, then in favour of blocking rules.
    """

    def precedence(rule: Rule) -> tuple:
        return len(rule.name), len(rule.host), rule.verdict == BLOCK

    best_match = when(lit(False), lit(None).cast("struct<rule string, verdict string>"))
    for rule in sorted(rules, key=precedence, reverse=True):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, rule_struct)
    return best_match


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url: str = "url",
    key: str = "page_id",
    is_unwanted: Column | None = None,
    tree: TemplateTree | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The verdict comes from the matching rule, falling back to the template. The tree is trained on
    all rows, labelled by ``is_unwanted`` (such as a manual spam flag) or, where that is null, by
    the rule's verdict. Unlabelled templates, typically including the one for null URLs, are
    allowed. Rows are not deduplicated. ``key`` is used only to salt joins on skewed hosts.
    """
    tree = tree or TemplateTree()
    label_col = unique_column_name(pages, "label")
    match_col = unique_column_name(pages, "ruling")
    salt = xxhash64(key, url)
    labelled_df = pages.withColumn(label_col, lit(is_unwanted).cast("boolean"))
    pages_with_rules = with_host_and_path(labelled_df, url).withColumn(
        match_col, longest_matching_rule(col("host"), col("path"), rules)
    )
    is_blocked = coalesce(label_col, col(match_col)["verdict"] == BLOCK)
    pattern = regexp_replace(
        regexp_replace("path", _OPAQUE_ID_PATTERN, "{id}"), "[0-9]++", "{n}"
    )
    patterns = pages_with_rules.groupBy("host", pattern.alias("shape")).agg(
        count("*").alias("urls"),
        count(is_blocked).alias("labelled"),
        count_if(is_blocked).alias("blocked"),
    )
    templates = tree.learn(patterns.withColumn("key", _key("host", "shape")))
    template_verdict = when(col("purity") >= tree.reject_purity, BLOCK).otherwise(ALLOW)
    return (
        attach(
            pages_with_rules, _key("host", pattern), templates, salt, templates.count()
        )
        .withColumn("rule", col(match_col)["rule"])
        .withColumn("verdict", coalesce(col(match_col)["verdict"], template_verdict))
        .drop(label_col, match_col)
    )


def _key(*parts: Column | str) -> Column:
    """Hash the parts into a compact join key. Only the last part may contain a slash."""
    return unhex(md5(concat_ws("/", *parts)))


def _collect_by_depth(column: str) -> Column:
    return sort_array(collect_list(struct("depth", column)))[column]
