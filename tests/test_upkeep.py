"""Tests that table maintenance jobs are idempotent and preserve unaffected data."""

from datetime import timedelta

from rallyline.jobs import history, knowledge, stats_upkeep
from rallyline.models.embedding import HashingEmbedder
from rallyline.plans import AS_OF
from rallyline.schemas import (
    KNOWLEDGE_ARTICLES,
    KNOWLEDGE_DOCS,
    PROCESSED_STATS,
    TENNIS_EVENTS,
)
from rallyline.sources.day_table import DayPartitionedTable
from rallyline.sources.folders import Workspace
from rallyline.sources.tables import read_table
from tests.compare import assert_same_rows, values
from tests.samples import DAY, at, make_event, make_dataframe


def test_load_history_is_idempotent(spark, odd_dir, tmp_path):
    history.load_history(spark, odd_dir, str(tmp_path))
    for table in history.load_history(spark, odd_dir, str(tmp_path)):
        assert_same_rows(
            values(table.read().drop("day")),
            values(read_table(spark, odd_dir, table.spec)),
        )


def test_retention_sweep_is_idempotent(spark, odd_dir):
    workspace = Workspace(spark, "sweep")
    tables = history.load_history(spark, odd_dir, workspace.root)
    first_report_df = history.sweep(tables, AS_OF, workspace.remove).filter(
        "kept_rows > 0"
    )
    retained_partitions = values(first_report_df, "table_name", "day", "kept_rows")
    files = [table.read().inputFiles() for table in tables]
    assert values(history.sweep(tables, AS_OF, workspace.remove)) == [
        (*partition, 0, "kept") for partition in retained_partitions
    ]
    assert [table.read().inputFiles() for table in tables] == files


def test_retention_sweep_drops_trims_or_keeps_partitions_by_max_age(spark):
    workspace = Workspace(spark, "sweep")
    table = DayPartitionedTable.under(spark, workspace.root, TENNIS_EVENTS)
    times = [-DAY, 99.999999, 100, DAY]
    table.load(
        make_dataframe(
            spark, TENNIS_EVENTS, [make_event(n, time) for n, time in enumerate(times)]
        )
    )
    newer_files = table.read(at(DAY)).inputFiles()

    def run_sweep(as_of):
        report_df = history.sweep(
            [table], as_of, workspace.remove, {"tennis_events": timedelta(days=2)}
        )
        return [row[2:] for row in values(report_df)]

    assert run_sweep(at(2 * DAY + 100)) == [
        (0, 1, "dropped"),
        (1, 1, "trimmed"),
        (1, 0, "kept"),
    ]
    assert run_sweep(at(2 * DAY + 101)) == [(0, 1, "dropped"), (1, 0, "kept")]
    assert table.read().inputFiles() == newer_files


def test_repeated_compaction_preserves_metrics(spark, odd_dir, tmp_path):
    compacted = stats_upkeep.compact(
        read_table(spark, odd_dir, PROCESSED_STATS), str(tmp_path / "once")
    )
    recompacted = stats_upkeep.compact(compacted.read(), str(tmp_path / "twice"))
    assert_same_rows(
        values(recompacted.read().drop("revisions")),
        values(compacted.read().drop("revisions")),
    )


def test_repeated_repair_preserves_metrics(spark, odd_dir, tmp_path):
    table = stats_upkeep.copy_for_repair(
        read_table(spark, odd_dir, PROCESSED_STATS), str(tmp_path)
    )
    events_df = read_table(spark, odd_dir, TENNIS_EVENTS)
    stats_upkeep.repair(table, events_df)
    assert set(values(table.read(), "action")) == {
        ("kept",),
        ("inserted",),
        ("replaced",),
    }
    repaired_rows = values(table.read().drop("action"))
    stats_upkeep.repair(table, events_df)
    assert_same_rows(values(table.read().drop("action")), repaired_rows)


def test_article_upsert_clears_embeddings_only_for_changed_text(spark, tmp_path):
    collection = knowledge.open_collection(spark, str(tmp_path))
    existing_docs = [
        {"doc_id": doc_id, "doc_text": "old", "embedding": [9.0, 9.0]}
        for doc_id in (1, 2, 3)
    ]
    knowledge.overwrite_collection(
        collection, make_dataframe(spark, KNOWLEDGE_DOCS, existing_docs)
    )
    texts = {1: " ", 2: "old", 3: "Old", 4: "new"}
    articles_df = make_dataframe(
        spark,
        KNOWLEDGE_ARTICLES,
        [{"doc_id": doc_id, "doc_text": text} for doc_id, text in texts.items()],
    )

    assert values(
        knowledge.upsert_articles(collection, articles_df).drop("revised_at")
    ) == [
        (1, "old", [9.0, 9.0], "kept"),
        (2, "old", [9.0, 9.0], "unchanged"),
        (3, "Old", None, "updated"),
        (4, "new", None, "inserted"),
    ]
    knowledge.embed_pending(collection, HashingEmbedder(dimension=2))
    embedded_rows = values(collection.read())
    assert [vector == [9.0, 9.0] for *_, vector in embedded_rows if vector] == [
        True,
        True,
        False,
        False,
    ]
    assert (
        values(knowledge.upsert_articles(collection, articles_df).drop("action"))
        == embedded_rows
    )
