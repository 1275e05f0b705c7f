"""Tests for pipeline stages on synthetic data: known bad documents, edge cases and empty input."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import values
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text(900, 14)
CLEAN_TEXTS = [generate_text(n) for n in range(200)]
TOXIC_TEXTS = [
    f"{generate_text(n, 40)} zork {generate_text(n + 1000, 40)}"
    for n in range(200, 260)
]
LOW_QUALITY_TEXTS = [
    "%%% ".join(generate_text(n).upper().split()) for n in range(260, 300)
] + ["too short"]
DUPLICATE_TEXTS = [CLEAN_TEXTS[0], replace_random_words(CLEAN_TEXTS[1], 1, 1)]
CONTAMINATED_TEXTS = [
    f"{generate_text(300, 41)} {BENCHMARK_ITEM} {generate_text(301, 30)}"
]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    texts = (
        CLEAN_TEXTS
        + TOXIC_TEXTS
        + LOW_QUALITY_TEXTS
        + DUPLICATE_TEXTS
        + CONTAMINATED_TEXTS
    )
    labelled_ids = [n for n in range(300) if n % 4]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
        "labels": {
            "doc_id": [*labelled_ids, 0],
            "quality": [
                *(int(texts[n] not in LOW_QUALITY_TEXTS) for n in labelled_ids),
                None,
            ],
            "toxic": [*(int(texts[n] in TOXIC_TEXTS) for n in labelled_ids), None],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_drops_bad_documents_and_tokenizes_clean_ones(spark, planted_dir):
    tokens_df = corpus_pipeline.run(spark, planted_dir)
    assert values(tokens_df, "doc_id", "round_trips") == [
        (n, True) for n in range(len(CLEAN_TEXTS))
    ]


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [6, 16, 12, 16, 16], strict=True)),
    ids=dict(corpus_pipeline.STAGES),
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, planted_dir, stage, rows_left
):
    edge_case_df = make_edge_case_documents(spark)
    result_df = stage(spark, edge_case_df, planted_dir)
    output_rows = values(result_df)
    assert len(output_rows) == rows_left
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert result_df.dtypes == edge_case_df.dtypes and Counter(
            output_rows
        ) <= Counter(values(edge_case_df))
    assert stage(spark, documents(spark, []), planted_dir).isEmpty()
