"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi nu pe ra si tu vé wo za dor fen gul".split()

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "_key",
    "_SALT",
    "_record",
    "_class",
    "_document",
    "_piece",
    "key",
    "words",
    "a.b",
]
CONFLICTING_COLUMN_NAMES += [
    "score",
    "kept",
    "size",
    "shard",
    "token_ids",
    "class_id",
    "item_id",
    "original",
]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate deterministic synthetic text that varies by seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "1234 %%% <> 56",
    "one",
    "it's  they'll\n\n\nwe've \n x\xa0y 　z  \x1c\x00 <|endoftext|>",
    "日本語のテキスト。🎾🎾 İSTANBUL ǅ é “quoted” ¿qué?",
    "same line\nsame line\r\n \n \nsame line\n",
    "again " * 300,
    "x" * 70_000,
    generate_text(1, 30_000),
    generate_text(2),
    generate_text(2),
]
# Also include a null ID, a duplicate row, and a duplicate ID with different text.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(3)),
    (10, EDGE_CASE_TEXTS[10]),
    (4, generate_text(4)),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], **columns: Sequence
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and any extra columns."""
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    base_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(base_columns | columns)).coalesce(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create the edge-case documents with a null ``lang`` and a column per conflicting name."""
    extra_columns = {
        name: [f"own {name}"] * len(EDGE_CASE_ROWS) for name in CONFLICTING_COLUMN_NAMES
    }
    return documents(
        spark,
        EDGE_CASE_ROWS,
        lang=pa.nulls(len(EDGE_CASE_ROWS), pa.string()),
        **extra_columns,
    )


def collect_edge_case_results(df: DataFrame, *output_cols: str) -> list[dict]:
    """Collect a result derived from ``make_edge_case_documents``.

    Asserts that all input rows and columns are preserved, except those in ``output_cols``.
    """
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in set(CONFLICTING_COLUMN_NAMES) - set(output_cols)
    )
    return rows


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as dicts, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
