"""Tests for Parquet sinks and workspaces, focusing on retries and interrupted writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from rallyline.schemas import TENNIS_EVENTS
from rallyline.sources import folders
from rallyline.sources.batch_tables import BatchLog, UpsertTable
from rallyline.sources.day_table import DayPartitionedTable
from tests.compare import values
from tests.samples import DAY, at, make_event, make_dataframe

COLUMNS = {"key": "string", "value": "int"}


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int").coalesce(
        1
    )


@pytest.fixture
def three_days(spark, tmp_path):
    table = DayPartitionedTable.under(spark, str(tmp_path), TENNIS_EVENTS)
    table.load(
        make_dataframe(
            spark,
            TENNIS_EVENTS,
            [
                make_event(1, -1e-6),
                make_event(2, 0),
                make_event(3, 5),
                make_event(4, DAY),
            ],
        )
    )
    return table


def test_batch_log_append_is_idempotent(spark, tmp_path, pairs):
    log = BatchLog(spark, str(tmp_path / "a log, oddly named"), COLUMNS)
    assert log.read().dtypes == list(COLUMNS.items())
    log.append(pairs(("a", 1)), 9)
    log.append(pairs(("a", 2)), 9)
    assert log.append(pairs(("b", 3))) == 10
    assert log.batches() == [9, 10]
    assert values(log.read()) == [("a", 1), ("b", 3)]


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path, pairs):
    log = BatchLog(spark, str(tmp_path), COLUMNS)
    log.append(pairs(("a", 1)), 0)
    log.append(pairs(("half", 2)), 1)
    Path(log.folder(1), "_SUCCESS").unlink()
    assert values(log.read()) == [("a", 1)]
    log.append(pairs(("whole", 2)), 1)
    assert values(log.read()) == [("a", 1), ("whole", 2)]


def test_latest_batch_lookup_uses_bounded_directory_listings(
    spark, tmp_path, monkeypatch
):
    log = BatchLog(spark, str(tmp_path), COLUMNS)
    list_calls = []
    original_child_names = folders.child_names
    for batch_id in [*range(0, 70_000, 20), 70_001]:
        Path(log.folder(batch_id), "_SUCCESS").mkdir(parents=True)
    monkeypatch.setattr(
        folders,
        "child_names",
        lambda *args: list_calls.append(args) or original_child_names(*args),
    )
    assert log.last() == 70_001 and len(list_calls) == 3
    assert (log.last(before=65_540), log.last(before=0)) == (65_520, -1)


def test_append_batch_is_idempotent_after_partial_commit(
    spark, three_days, monkeypatch
):
    def move_file_then_fail(*args):
        monkeypatch.undo()
        folders.move_file(*args)
        raise OSError("made-up failure")

    batch_df = make_dataframe(
        spark, TENNIS_EVENTS, [make_event(5, DAY), make_event(6, 2 * DAY)]
    )
    monkeypatch.setattr(folders, "move_file", move_file_then_fail)
    with pytest.raises(OSError, match="made-up"):
        three_days.append_batch(batch_df, 0)
    for _ in range(2):
        three_days.append_batch(batch_df, 0)
    assert three_days.read().count() == 6
    assert three_days.days_with_batches() == [date(2025, 7, 1), date(2025, 7, 2)]


def test_upserts_are_preserved_across_compaction_and_retries(spark, tmp_path, pairs):
    table = UpsertTable(spark, str(tmp_path), COLUMNS, ["key"], merge_every=2)
    expected = {}
    for batch_id, key in enumerate(["a", None, "a", "b", None]):
        table.upsert(pairs((key, batch_id)), batch_id)
        table.upsert(pairs((key, -1)), batch_id)
        assert dict(values(table.read(before=batch_id))) == expected
        expected[key] = batch_id
        assert len(table.batches()) <= 2
    assert values(table.read()) == [(None, 4), ("a", 2), ("b", 3)]


def test_new_partitioned_table_is_empty_with_declared_schema(spark, tmp_path):
    df = DayPartitionedTable.under(spark, str(tmp_path), TENNIS_EVENTS).read()
    assert df.isEmpty()
    assert dict(df.dtypes) == TENNIS_EVENTS.columns | {"day": "date"}


def test_range_read_prunes_partitions(three_days):
    assert three_days.days() == [date(2025, 6, 29), date(2025, 6, 30), date(2025, 7, 1)]
    df = three_days.read(at(0), at(5))
    assert values(df, "event_time") == [(at(0),)]
    assert all("day=2025-06-30" in path for path in df.inputFiles())


def test_null_in_required_column_fails_entire_write(spark, three_days):
    with pytest.raises(
        SparkRuntimeException, match="tennis_events.opponent must not be null"
    ):
        three_days.append(
            make_dataframe(
                spark, TENNIS_EVENTS, [make_event(5), make_event(6, opponent=None)]
            )
        )
    assert three_days.read().count() == 4


def test_upsert_preserves_other_partitions_and_keys(spark, three_days):
    other_days = [date(2025, 6, 29), date(2025, 7, 1)]
    files = set(three_days.read_days(other_days).inputFiles())
    updates_df = make_dataframe(
        spark,
        TENNIS_EVENTS,
        [make_event(2, 0, ace_count=7), make_event(9, 9, ace_count=8)],
    )
    three_days.upsert(
        updates_df, ["event_time", "event_id"], when_matched={"outcome": lit("redone")}
    )
    assert set(three_days.read_days(other_days).inputFiles()) == files
    assert values(
        three_days.read(at(0), at(DAY)), "event_time", "ace_count", "outcome"
    ) == [
        (at(0), 7, "redone"),
        (at(5), 0, "in_play"),
        (at(9), 8, "in_play"),
    ]


def test_recover_completes_interrupted_rewrite(three_days, tmp_path, monkeypatch):
    def delete_partition_files_then_fail(_df, _mode):
        for file in tmp_path.glob("*/day=2025-06-30/*"):
            file.unlink()
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(three_days, "_write", delete_partition_files_then_fail)
        three_days.rewrite(three_days.read(at(1), at(DAY)))
    with pytest.raises(RuntimeError, match="recover"):
        three_days.rewrite(three_days.read())
    three_days.recover()
    assert values(three_days.read(), "event_time") == [
        (at(-1e-6),),
        (at(5),),
        (at(DAY),),
    ]

    files = three_days.read().inputFiles()
    three_days.recover()
    assert three_days.read().inputFiles() == files


def test_registered_table_is_queryable_with_sql(spark, three_days):
    three_days.register("registered_events")
    assert (
        spark.sql("SELECT * FROM registered_events WHERE day = '2025-06-30'").count()
        == 2
    )


def test_workspace_root_is_under_checkpoint_directory(spark):
    assert folders.Workspace(spark, "trial").root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_workspace_remove_rejects_paths_outside_root(spark, tmp_path):
    workspace = folders.Workspace(spark, "trial", parent=str(tmp_path))
    for path in (str(tmp_path), workspace.path(".."), f"{workspace.root}-sibling"):
        with pytest.raises(ValueError, match="not made by this run"):
            workspace.remove(path)
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_directory(SimpleNamespace(conf={}, sparkContext=context))
