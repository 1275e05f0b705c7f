"""Tests for prompts, completions, backfills and notifications. Model responses are stubbed."""

import io
import json
import time
from datetime import datetime

import pytest

from rallyline.jobs import commentary as jobs
from rallyline.models import narration
from rallyline.models.hosted import HostedEmbedder, HostedNarrator
from rallyline.operators import commentary_audit
from rallyline.operators.commentary import Commentator, with_completion
from rallyline.plans import AS_OF, commentary, commentary_sql
from rallyline.plans.shared_sql import EVENTS, IS_SIGNIFICANT, QUERY_TEXT
from rallyline.schemas import AI_COMMENTARY, KNOWLEDGE_DOCS, TENNIS_EVENTS, TENNIS_FEED
from rallyline.sources.day_table import DayPartitionedTable
from rallyline.sources.tables import read_table
from tests.compare import assert_matches_sql, records, values
from tests.samples import at, make_event, event_id, fast_ace, make_dataframe


@pytest.fixture
def documents(spark):
    texts = ["Rain fell. Ada once hit 19 aces in a day. More rain.", None]
    return make_dataframe(
        spark,
        KNOWLEDGE_DOCS,
        [{"doc_id": n, "doc_text": t} for n, t in enumerate(texts)],
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_prompts_contain_event_followed_by_full_context(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    prompts = commentary.build_prompts(spark, data_dir)
    sql = f"""SELECT query_id, event_id, player, context FROM ({commentary_sql.ASSEMBLE_CONTEXT})
        JOIN retrieval_requests USING (query_id) JOIN {EVENTS} USING (event_id)"""
    assert_matches_sql(prompts.drop("system_prompt", "user_prompt"), data_dir, sql)
    for row in prompts.collect():
        event, end = json.JSONDecoder().raw_decode(
            row.user_prompt, row.user_prompt.index("{")
        )
        assert list(event) == [field.name for field in TENNIS_FEED.fields]
        assert (event["event_id"], event["player"]) == (row.event_id, row.player)
        assert row.context in row.user_prompt[end:]
        assert "at most 35 words" in row.system_prompt


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_commentary_for_each_significant_ace_passes_audit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = commentary.generate_commentary_text(spark, data_dir)
    audit = commentary_audit.audit_commentary_rules(
        lines, read_table(spark, data_dir, TENNIS_EVENTS)
    )
    sql = f"""SELECT event_id, false AS too_long, true AS cites_event
        FROM {EVENTS} WHERE {IS_SIGNIFICANT}"""
    assert_matches_sql(
        audit.select("event_id", "too_long", "cites_event"), data_dir, sql
    )


def test_template_narrator_uses_retrieved_context(spark, documents):
    aces = make_dataframe(spark, TENNIS_EVENTS, [fast_ace(1)])
    (line,) = Commentator(documents).with_lines(aces).collect()
    assert line.commentary_text.startswith("Ada ")
    assert line.commentary_text.endswith(
        "ace number 1 at 215.5 km/h in the Harbour Open, "
        "and the notes add: Ada once hit 19 aces in a day."
    )
    assert (line.rag_docs_used, line.model_name) == (1, "template-narrator")


def test_custom_narrator_receives_sampling_parameters(spark, documents):
    class EchoNarrator:
        name = "echo"

        def complete(self, system_prompt, user_prompt, *, temperature, max_tokens):
            return f"\n {temperature} {max_tokens} {'19 aces' in user_prompt}\t"

    aces = make_dataframe(spark, TENNIS_EVENTS, [fast_ace(1)])
    (line,) = Commentator(documents, narrator=EchoNarrator()).with_lines(aces).collect()
    assert (line.commentary_text, line.model_name) == ("0.7 60 True", "echo")
    assert line.latency_ms >= 0


def test_blank_completion_uses_fallback_without_affecting_other_rows(spark, documents):
    class PartiallyBlankNarrator:
        name = "choosy"

        def complete(self, system_prompt, user_prompt, *, temperature, max_tokens):
            return " " if event_id(1) in user_prompt else "Ace."

    aces = make_dataframe(spark, TENNIS_EVENTS, [fast_ace(1), fast_ace(2)])
    lines = Commentator(documents, narrator=PartiallyBlankNarrator()).with_lines(aces)
    assert values(lines, "event_id", "commentary_text", "model_name") == [
        (event_id(1), narration.FALLBACK_LINE, "fallback"),
        (event_id(2), "Ace.", "choosy"),
    ]


def test_completions_within_task_run_with_bounded_concurrency(spark):
    class SlowNarrator:
        name, concurrency = "slow", 20

        def complete(self, system_prompt, user_prompt, *, temperature, max_tokens):
            time.sleep(0.2)
            return f"{user_prompt} {time.time()}"

    single_partition_df = spark.range(100, numPartitions=1)
    prompts = single_partition_df.selectExpr(
        "'' system_prompt", "string(id) user_prompt"
    )
    completions = values(
        with_completion(prompts, SlowNarrator()), "user_prompt", "commentary_text"
    )
    assert all(line.split()[0] == prompt for prompt, line in completions)
    end_times = [float(line.split()[1]) for _, line in completions]
    assert 0.7 < max(end_times) - min(end_times) < 5


def test_hosted_models_use_openai_compatible_payloads(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        body = json.loads(request.data)
        calls.append((request.full_url, body))
        embeddings = [
            {"index": n, "embedding": [len(text)]}
            for n, text in enumerate(body.get("input", []))
        ]
        return io.StringIO(
            json.dumps(
                {
                    "choices": [{"message": {"content": "Ace!"}}],
                    "data": embeddings[::-1],
                }
            )
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    embedder = HostedEmbedder(
        "http://models.example/v1", "tiny", dimension=1, texts_per_call=2
    )
    assert embedder.embed(["a", "bb", "ccc"]).tolist() == [[1], [2], [3]]
    narrator = HostedNarrator("http://models.example/v1", "small")
    assert (
        narrator.complete("S", "U", temperature=0.7, max_tokens=narration.MAX_TOKENS)
        == "Ace!"
    )
    url, body = calls[2]
    assert url == "http://models.example/v1/chat/completions"
    assert [message["content"] for message in body["messages"]] == ["S", "U"]
    assert (body["model"], body["temperature"], body["max_tokens"]) == (
        "small",
        0.7,
        60,
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_backfill_covers_only_significant_aces_without_commentary(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    backfilled = commentary.commentary_backfill(spark, data_dir)
    sql = f"""SELECT event_id, player, {QUERY_TEXT} AS query_text, 3 AS rag_docs_used,
            TIMESTAMPTZ '{AS_OF}' AS created_at
        FROM {EVENTS} ANTI JOIN ai_commentary USING (event_id) WHERE {IS_SIGNIFICANT}"""
    assert_matches_sql(
        backfilled.drop("commentary_text", "model_name", "latency_ms"), data_dir, sql
    )


def test_backfill_is_idempotent(spark, tmp_path, documents):
    table = DayPartitionedTable.under(spark, str(tmp_path), AI_COMMENTARY)
    existing_line = {
        "event_id": event_id(1),
        "created_at": at(1),
        "commentary_text": "",
    }
    table.load(make_dataframe(spark, AI_COMMENTARY, [existing_line]))
    events = make_dataframe(
        spark, TENNIS_EVENTS, [fast_ace(1), fast_ace(2), fast_ace(2), make_event(3)]
    )
    commentator = Commentator(documents)
    assert jobs.backfill(table, events, commentator, at(5)).count() == 1
    assert jobs.backfill(table, events, commentator, at(6)).count() == 0
    assert values(table.read(), "event_id", "created_at") == [
        (event_id(1), at(1)),
        (event_id(2), at(5)),
    ]


def test_notification_payloads_match_stored_commentary(spark, odd_dir):
    outbox = commentary.commentary_notifications(spark, odd_dir)
    sql = """SELECT DISTINCT event_id, created_at, commentary_text,
            'commentary_channel' AS channel, player
        FROM ai_commentary LEFT JOIN tennis_events USING (event_id)"""
    assert_matches_sql(outbox.drop("payload"), odd_dir, sql)
    for row in records(outbox):
        payload = json.loads(row["payload"])
        assert datetime.fromisoformat(payload.pop("timestamp")) == row["created_at"]
        assert payload == {
            "type": "commentary",
            "text": row["commentary_text"],
            "player": row["player"],
        }


def test_enqueue_announcements_is_idempotent(spark, tmp_path):
    outbox = jobs.open_outbox(spark, str(tmp_path))
    for texts in (["a"], ["a", "b"], ["a", "b"]):
        lines = [
            {"event_id": "e", "created_at": at(0), "commentary_text": text}
            for text in texts
        ]
        jobs.enqueue_announcements(
            outbox,
            make_dataframe(spark, AI_COMMENTARY, lines),
            make_dataframe(spark, TENNIS_EVENTS, []),
        )
    assert values(outbox.read(), "commentary_text") == [("a",), ("b",)]
