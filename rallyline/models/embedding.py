"""The text embedding model: its two interfaces, and a stand-in that needs no weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    lit,
    log2,
    lower,
    regexp_extract_all,
    when,
    zip_with,
)

from rallyline.operators.rows import evaluated_once

# How many times a text's first word counts, against once for the hash of the text itself.
_WORD_WEIGHT = 12


class BatchEmbedder(Protocol):
    """Turns texts into vectors of ``dimension`` finite numbers, equal texts into equal vectors.

    The object is pickled into tasks, so a real model should load its weights on first use.
    """

    dimension: int

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """One row per text."""


@runtime_checkable
class SparkEmbedder(Protocol):
    """The same as a DataFrame transformation, for a model that runs inside the JVM."""

    dimension: int

    def transform(self, rows: DataFrame, text: str) -> DataFrame:
        """Add the ``embedding`` of a text column; null for a null text."""


Embedder = BatchEmbedder | SparkEmbedder


@dataclass(frozen=True)
class HashingEmbedder:
    """Unit-length sets of hashed words (Weinberger et al., 2009), taken over the whole text.

    Capitalised words weigh ``name_weight`` times more, since searches ask about players and
    tournaments, and a word weighs a little less for each new word before it, since texts lead with
    their subject. A faint hash of the text itself tells apart texts that have the same words.
    """

    dimension: int = 256
    name_weight: float = 4.0

    def transform(self, rows: DataFrame, text: str) -> DataFrame:
        """Add the ``embedding`` of a text column; null for a null text."""

        def repeated(term: Column, times: Column | int) -> Column:
            """A term counts in two slots, so that two words seldom collide in full."""
            return flatten(array_repeat(array(term, concat(term, lit(" "))), times))

        def weighted(word: Column, place: Column) -> Column:
            weight = when(word.rlike(r"^\p{Lu}"), self.name_weight).otherwise(1)
            times = ceil(_WORD_WEIGHT * weight / log2(place + 2)).cast("int")
            return repeated(lower(word), times)

        content = coalesce(text, lit(""))
        words = array_distinct(regexp_extract_all(content, lit(r"(?U)\w+"), 0))
        terms = concat(flatten(F.transform(words, weighted)), repeated(content, 1))
        # The upper half of the counts is subtracted from the lower, so that collisions cancel out.
        counter = HashingTF(
            inputCol="_terms", outputCol="_counts", numFeatures=2 * self.dimension
        )
        halves = (
            F.slice("_counts", at, self.dimension) for at in (1, self.dimension + 1)
        )
        unit = expr(
            "aggregate(_signed, 1e-30, (total, x) -> total + x * x,"
            " total -> transform(_signed, x -> float(x / sqrt(total))))"
        )
        return (
            counter.transform(rows.withColumn("_terms", terms))
            .withColumn("_counts", vector_to_array("_counts"))
            .withColumn("_signed", zip_with(*halves, lambda plus, minus: plus - minus))
            .transform(evaluated_once, when(col(text).isNotNull(), unit), "embedding")
            .drop("_terms", "_counts", "_signed")
        )
