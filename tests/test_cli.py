"""End-to-end CLI tests, from argument parsing to output tables."""

import re

import pytest

from rallyline.cli import build_parser
from rallyline.plans import (
    dashboard_sql,
    monitoring,
    monitoring_sql,
)
from rallyline.schemas import AI_COMMENTARY, PROCESSED_STATS
from rallyline.sources.tables import read_table
from rallyline.sources.topics import FolderTopic
from rallyline.streaming.monitoring import HealthAlertsJob
from tests import odd_data
from tests.compare import assert_matches_sql, values


@pytest.fixture
def run(spark):
    def run_command(command_line):
        args = build_parser().parse_args(command_line.split())
        args.run(spark, args)

    return run_command


def made_up_narrator():
    class StubNarrator:
        name = "terse"

        def complete(self, system_prompt, user_prompt, *, temperature, max_tokens):
            return "Ace."

    return StubNarrator()


@pytest.mark.parametrize("group", ["query", "live", "job"])
def test_group_help_lists_subcommands(run, capsys, group):
    with pytest.raises(SystemExit, match="0"):
        run(f"{group} --help")
    assert "commentary" in capsys.readouterr().out


def test_query_accepts_parameters_as_options(spark, run, odd_dir, tmp_path):
    run(
        f"query player_history --data {odd_dir} --player Bo --limit 2 --output {tmp_path}/out"
    )
    sql = f"FROM ({dashboard_sql.PLAYER_HISTORY}) WHERE player = 'Bo' AND recency <= 2"
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), odd_dir, sql)


def test_published_heartbeats_populate_health_report_and_alerts(
    spark, run, odd_dir, tmp_path
):
    run(f"job publish heartbeats --data {odd_dir} --to {tmp_path}/topic")
    # Synthetic invalid messages: one with malformed JSON and one without a status.
    invalid_messages = [
        ("{",),
        ('{"time": "2025-06-30T00:00:00Z", "component": "api"}',),
    ]
    topic = FolderTopic("system-health", f"{tmp_path}/topic")
    topic.send(spark.createDataFrame(invalid_messages, ["msg_value"]))
    options = f"--source {tmp_path}/topic --target {tmp_path} --checkpoint {tmp_path}/c --drain"
    run(f"live archive heartbeats {options}")
    run(f"live health-alerts --from-topic {options}")
    report = monitoring.health_report(spark, str(tmp_path))
    assert_matches_sql(report, odd_dir, monitoring_sql.HEALTH_REPORT)
    alerts = HealthAlertsJob(spark, str(tmp_path)).read()
    assert_matches_sql(alerts, odd_dir, monitoring_sql.STREAM_HEALTH_ALERTS)
    rejects = spark.read.parquet(f"{tmp_path}/system_health_rejects").select(
        "reason", "field_name"
    )
    assert values(rejects) == [("broken", None), ("missing_field", "status")]


def test_backfills_loaded_tables_and_lists_expired_partitions(
    spark, run, capsys, odd_dir, tmp_path
):
    run(f"job load-history --data {odd_dir} --target {tmp_path}")
    run(f"job build-collection --data {odd_dir} --target {tmp_path}/notes")
    model_options = (
        f"--collection {tmp_path}/notes --narrator {__name__}:made_up_narrator"
    )
    run(f"job backfill-commentary --target {tmp_path} {model_options}")
    lines = read_table(spark, str(tmp_path), AI_COMMENTARY)
    backfilled_count = lines.filter(
        "model_name = 'terse' AND rag_docs_used = 3"
    ).count()
    assert lines.count() - len(odd_data.COMMENTARY_LINES) == backfilled_count > 0

    run(
        f"job list-expired --target {tmp_path} --as-of 2025-07-01T12:00 --keep f1_telemetry=365"
    )
    assert capsys.readouterr().out.replace(f"{tmp_path}/", "").split() == [
        "tennis_events.parquet/day=2025-04-01",
        "processed_stats.parquet/day=2025-05-31",
        "system_health.parquet/day=2025-06-23",
    ]


@pytest.mark.parametrize(
    ("command", "source", "written"),
    [
        (
            "commentary --documents {data}/knowledge_docs.parquet",
            "tennis_messages",
            "commentary",
        ),
        ("archive laps", "lap_messages", "f1_telemetry.parquet"),
        ("match-totals", "tennis_messages", "match_totals"),
        ("ace-counts", "tennis_messages", "running_aces"),
        ("sessions", "tennis_messages", "sessions"),
        ("lap-numbers", "lap_messages", "lap_numbers"),
        ("snapshots", "processed_stats", "match_snapshots"),
        ("request-counts", "api_requests", "request_counts"),
        ("health-alerts", "system_health", "health_alerts"),
        (
            "commentary-delay --lines {data}/ai_commentary.parquet",
            "tennis_events",
            "*_delays",
        ),
    ],
)
def test_live_command_writes_output_and_progress_tables(
    run, odd_dir, tmp_path, command, source, written
):
    options = f"--source {odd_dir}/{source}.parquet --target {tmp_path} --checkpoint {tmp_path}/c"
    run(f"live {command.format(data=odd_dir)} {options} --drain")
    assert any(tmp_path.glob(f"{written}/**/*.parquet"))
    assert any(tmp_path.glob("progress/**/*.parquet"))
