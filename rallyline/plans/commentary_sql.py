"""DuckDB SQL reference queries for ``rallyline.plans.commentary``."""

from rallyline.plans.shared_sql import EVENTS, IS_SIGNIFICANT, utc_date

_IS_VALID_EMBEDDING = (
    "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
)

CURRENT_ARTICLES = r"""
SELECT * FROM knowledge_articles WHERE regexp_matches(doc_text, '[^ \t\r\n]')
QUALIFY row_number() OVER (
    PARTITION BY doc_id ORDER BY revised_at DESC NULLS LAST, doc_text DESC) = 1
"""

REFRESH_KNOWLEDGE_BASE = f"""
SELECT doc_id, coalesce(article.doc_text, document.doc_text) AS doc_text,
    CASE WHEN document.doc_id IS NULL THEN 'inserted' WHEN article.doc_id IS NULL THEN 'kept'
         WHEN article.doc_text = document.doc_text THEN 'unchanged' ELSE 'updated' END AS action,
    action IN ('inserted', 'updated') AS needs_embedding
FROM knowledge_docs document FULL JOIN ({CURRENT_ARTICLES}) article USING (doc_id)
"""

SIMILARITY_JOIN = f"""
WITH queries AS (
    SELECT query_id, embedding::DOUBLE[] AS asked FROM retrieval_requests WHERE {_IS_VALID_EMBEDDING}
), documents AS (
    SELECT doc_id, embedding::DOUBLE[] AS held FROM knowledge_docs WHERE {_IS_VALID_EMBEDDING}
), measured AS (
    SELECT query_id, doc_id, list_distance(asked, held) ** 2 AS distance FROM queries, documents
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY distance, doc_id))::INT AS hit_rank,
    doc_id, distance
FROM measured QUALIFY hit_rank <= 3
"""

ASSEMBLE_CONTEXT = f"""
SELECT query_id,
    string_agg(coalesce(doc_text, ''), chr(10) || chr(10) ORDER BY hit_rank) AS context,
    count(hit_rank)::INT AS docs_used
FROM retrieval_requests
LEFT JOIN ({SIMILARITY_JOIN}) USING (query_id) LEFT JOIN knowledge_docs USING (doc_id)
GROUP BY query_id
"""

COMMENTARY_COVERAGE = f"""
WITH delays AS (
    SELECT tournament, {utc_date("event_time")} AS day, (
        SELECT epoch_us(min(created_at)) FROM ai_commentary WHERE event_id = aces.event_id
    ) - epoch_us(event_time) AS delay
    FROM {EVENTS} aces WHERE {IS_SIGNIFICANT}
)
SELECT tournament, day, count(*) AS significant, count(delay) AS covered,
    count(*) FILTER (delay <= 3500000) AS on_time,
    avg(delay) / 1e6 AS avg_delay_seconds, max(delay) / 1e6 AS max_delay_seconds
FROM delays GROUP BY ALL
"""

COMMENTARY_RULE_AUDIT = rf"""
WITH lines AS (
    SELECT DISTINCT event_id, commentary_text,
        len(regexp_extract_all(commentary_text, '[^ \t\r\n]+'))::INT AS word_count,
        regexp_extract_all(commentary_text, '[0-9]+(?:\.[0-9]+)?')::DOUBLE[] AS figures
    FROM ai_commentary
)
SELECT event_id, commentary_text, word_count, word_count > 35 AS too_long,
    len(figures) > 0 AS has_figure,
    CASE WHEN event_time IS NOT NULL THEN len([
        x FOR x IN figures IF x = ace_count OR (isfinite(speed_kmh) AND abs(x - speed_kmh) <= 0.5)
    ]) > 0 END AS cites_event
FROM lines LEFT JOIN {EVENTS} USING (event_id)
"""

COMMENTARY_LATENCY_HISTOGRAM = f"""
SELECT {utc_date("created_at")} AS day, model_name, le,
    count(*) FILTER (latency_ms <= le::DOUBLE) AS bucket_count, count(*) AS total_count,
    sum(latency_ms)::BIGINT AS sum_ms
FROM (
    SELECT *, unnest(['500', '750', '1000', '2500', '5000', '7500', '10000', '+Inf']) AS le
    FROM (SELECT DISTINCT * FROM ai_commentary) WHERE latency_ms IS NOT NULL)
GROUP BY ALL
"""

PLAYER_RECORDS = """
WITH matches AS (
    SELECT player, match_id, count(DISTINCT event_id) FILTER (outcome = 'ace') AS aces
    FROM tennis_events GROUP BY ALL
), totals AS (
    SELECT player, count(*) AS matches, sum(aces)::BIGINT AS aces, max(aces) AS best_match_aces
    FROM matches GROUP BY ALL
), fastest AS (
    SELECT player, speed_kmh AS fastest_ace, tournament AS fastest_ace_tournament
    FROM tennis_events WHERE outcome = 'ace' AND isfinite(speed_kmh)
    QUALIFY row_number() OVER (
        PARTITION BY player ORDER BY speed_kmh DESC, event_time, event_id) = 1
)
SELECT * FROM totals LEFT JOIN fastest USING (player)
"""
