"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context it was observed
in, after an escape from each longer one (method C, with full exclusion). Counts are frozen after
training, so a text's code length is an exact sum over its bytes. The predicted language is the one
with the shortest code length.

Texts are lowercased and each run of non-letters is collapsed to one space, since case, digits and
symbols say more about a text's source than about its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, map_from_arrays, posexplode

from rallyline.llm import arrays
from rallyline.llm.frames import (
    broadcast_model,
    limit_arrow_batches,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from rallyline.sources.folders import Workspace

UNDETERMINED = "und"

_SPACE = ord(" ")
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
# A task flushes its partial counts once its buffer exceeds this size.
_MAX_BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class _ContextLevel:
    """Contexts of one length and their n-grams, stored as sorted big-endian packed integers."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language.

    ``ngram_counts[k]`` holds the sorted n-grams of k + 1 bytes and their counts. Every n-gram's
    suffix must also be present. Exclusion then only rescales the next shorter context, so it is
    precomputed as part of the escape cost.
    """

    def __init__(self, ngram_counts: list[tuple[np.ndarray, np.ndarray]]):
        self.levels: list[_ContextLevel] = []
        lower_order = (np.zeros(1, np.int64), np.array([1 / 256]))
        for length, (ngrams, counts) in enumerate(ngram_counts):
            contexts, context_ids = np.unique(ngrams >> 8, return_inverse=True)
            escape_counts = np.bincount(context_ids)
            totals = np.bincount(context_ids, counts) + escape_counts
            probs = counts / totals[context_ids]
            suffix_indices = np.searchsorted(
                lower_order[0], ngrams & _byte_mask(length)
            )
            excluded_mass = np.bincount(context_ids, lower_order[1][suffix_indices])
            escape_bits = -np.log2(
                escape_counts / totals / (1 - excluded_mass).clip(1e-300)
            )
            self.levels.append(
                _ContextLevel(ngrams, -np.log2(probs), contexts, escape_bits)
            )
            lower_order = (ngrams, probs)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each full-length n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & _byte_mask(length + 1)
            is_found, indices = _lookup_sorted(level.grams, suffixes)
            bits[pending[is_found]] += level.gram_bits[indices]
            pending = pending[~is_found]
            suffixes = suffixes[~is_found]
            has_context, indices = _lookup_sorted(level.contexts, suffixes >> 8)
            bits[pending[has_context]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language label."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        text: str = "text",
        language: str = "lang",
        order: int = 4,
        node_budget: int = 2_000_000,
    ) -> LanguageModel:
        """Fit the model by counting contexts of up to ``order`` bytes over all labelled rows.

        Trees are pruned by frequency: an n-gram is kept if its relative frequency in its language
        is at least languages * (order + 1) / ``node_budget``. Rarer n-grams back off to a shorter
        context. This caps the model at ``node_budget`` n-grams regardless of corpus size.
        """
        if not 0 <= order <= 6:
            raise ValueError("The order must be from 0 to 6.")
        spark = training_df.sparkSession
        limit_arrow_batches(spark)
        labelled_df = training_df.select(
            col(language).cast("string").alias("language"),
            text_or_empty(text).alias("text"),
        ).filter("language IS NOT NULL")
        counts_df = (
            labelled_df.mapInArrow(
                lambda batches: _count_ngrams(batches, order),
                "language string, gram long, n long",
            )
            .groupBy("language", "gram")
            .agg(F.sum("n").alias("n"))
        )
        with Workspace(spark, "language") as workspace:
            counts_df = workspace.materialise(counts_df, "counts")
            totals = (
                counts_df.groupBy("language")
                .agg(F.sum("n"))
                .limit(node_budget // 256 + 1)
            )
            totals = dict(totals.collect())
            if len(totals) * 256 > node_budget:
                raise ValueError(
                    "The node budget is too small for this many languages."
                )
            if not totals:
                return cls({}, order)
            min_frequency = len(totals) * (order + 1) / node_budget
            totals_map = map_from_arrays(lit(list(totals)), lit(list(totals.values())))
            suffixes = (
                col("gram").bitwiseAND(_byte_mask(size + 1))
                for size in range(order + 1)
            )
            nodes = (
                counts_df.select(
                    "language", "n", posexplode(array(*suffixes)).alias("k", "gram")
                )
                .groupBy("language", "k", "gram")
                .agg(F.sum("n").alias("n"))
                .filter(col("n") >= min_frequency * totals_map[col("language")])
                .toArrow()
                .sort_by("gram")
            )

        def get_ngram_counts(lang: str, length: int) -> tuple[np.ndarray, np.ndarray]:
            level = nodes.filter(
                (pc.field("language") == lang) & (pc.field("k") == length)
            )
            return level["gram"].to_numpy(), level["n"].to_numpy()

        trees = {
            lang: ContextTree(
                [get_ngram_counts(lang, length) for length in range(order + 1)]
            )
            for lang in sorted(totals)
        }
        return cls(trees, order)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        ngrams, sizes = _extract_ngrams(texts, self.order)
        encoded = pc.dictionary_encode(pa.array(ngrams))
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        sort_order = np.argsort(unique_ngrams)
        starts = arrays.lengths_to_offsets(sizes)[:-1][sizes > 0]
        lengths = np.zeros((len(texts), len(self.trees)))
        bits = np.zeros(len(unique_ngrams))
        for lang_index, tree in enumerate(self.trees.values()):
            bits[sort_order] = tree.bits(unique_ngrams[sort_order])
            lengths[sizes > 0, lang_index] = np.add.reduceat(bits.take(indices), starts)
        return lengths

    def identify(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` under equal priors, and its ``code_bits``.

        Ties resolve to the first language. The result is "und" with score 0 and 0 bits if the text
        is null or has no letters, or if the model has no languages.
        """
        spark = df.sparkSession
        model_broadcast = broadcast_model(spark, self)
        predict_udf = make_text_udf(
            spark,
            lambda texts: model_broadcast.value._predict(texts),
            "lang_pred string, score double, code_bits double",
        )
        return with_struct_fields(df, predict_udf(text_or_empty(text)))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = pa.array([*self.trees, UNDETERMINED])
        label_ids = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        bits = np.zeros(len(texts))
        if self.trees:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            lengths = self.code_lengths(texts)[has_letter]
            label_ids[has_letter], bits[has_letter] = lengths.argmin(
                axis=1
            ), lengths.min(axis=1)
            score[has_letter] = 1 / np.exp2(bits[has_letter, None] - lengths).sum(
                axis=1
            )
        return arrays.records(
            lang_pred=labels.take(label_ids), score=score, code_bits=bits
        )


def _byte_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def _lookup_sorted(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the query keys found in ``sorted_keys``, and the indices of the matches."""
    indices = np.searchsorted(sorted_keys, query_keys)
    is_found = np.append(sorted_keys, -1)[indices] == query_keys
    return is_found, indices[is_found]


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each normalised byte, and the n-gram count per text.

    Contexts at the start of a text are padded with zero bytes, which normalised text never contains.
    """
    data, offsets = arrays.byte_view(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8)
    is_repeated_space = np.zeros(len(data) + 1, bool)
    is_repeated_space[1:-1] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_repeated_space[offsets] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    padded = np.concatenate((np.zeros(7, np.uint8), data[~is_repeated_space[:-1]]))
    ngrams = np.ndarray(offsets[-1], ">i8", padded, strides=(1,)) & _byte_mask(
        order + 1
    )
    sizes = np.diff(offsets)
    for position in range(order):
        ngrams[offsets[:-1][sizes > position] + position] &= _byte_mask(position + 1)
    return ngrams, sizes


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of highest-order n-grams per language, aggregated in bounded memory."""
    buffers: dict[str, list[pa.StructArray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffers:
            lang, chunks = buffers.popitem()
            table = pa.Table.from_struct_array(pa.chunked_array(chunks))
            sums = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            columns = [pa.repeat(lang, len(sums)), sums["values"], sums["counts_sum"]]
            yield from pa.table(columns, ["language", "gram", "n"]).to_batches()

    for batch in batches:
        for lang in batch["language"].unique().to_pylist():
            for texts in arrays.iter_text_slices(
                batch["text"].filter(pc.equal(batch["language"], lang))
            ):
                buffers.setdefault(lang, []).append(
                    pc.value_counts(_extract_ngrams(texts, order)[0])
                )
        if (
            sum(len(chunk) for chunks in buffers.values() for chunk in chunks)
            > _MAX_BUFFERED_COUNTS
        ):
            yield from flush()
    yield from flush()
