"""The FAQ queries in DuckDB SQL, with searches written as plain joins that score every candidate."""

from quaymill.plans.text_sql import (
    mentions,
    normalized_text_sql,
    tokens_sql,
    shingles_sql,
)


def clean_pages_sql(revisions: str) -> str:
    """Return SQL that extracts plain text from the latest revision of each page in ``revisions``."""
    return rf"""
WITH latest AS (
    SELECT * FROM {revisions} QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY updated_at DESC) = 1
), steps AS (
    SELECT *,
        regexp_replace(html, '(?is)<!--.*?-->|<script([\s/][^>]*)?>.*?</script([\s/][^>]*)?>'
                             || '|<style([\s/][^>]*)?>.*?</style([\s/][^>]*)?>', '', 'g') AS visible,
        regexp_replace(visible, '(?i)</?(p|div|br|li|h[1-6])([\s/][^>]*)?>', chr(10), 'g') AS broken,
        regexp_replace(broken, '<[A-Za-z/!][^>]*>', '', 'g') AS bare,
        replace(replace(replace(replace(replace(replace(bare, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
            '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&') AS decoded,
        list_transform(string_split(regexp_replace(decoded, '[ \t\r]+', ' ', 'g'), chr(10)),
                       lambda line: trim(line, ' ')) AS lines
    FROM latest WHERE html IS NOT NULL
)
SELECT page_id, org_id, product,
       coalesce(array_to_string(list_filter(lines, lambda line: line <> ''), chr(10)), '') AS text
FROM steps"""


def qa_chunks_sql(revisions: str) -> str:
    """Return SQL that extracts question-answer pairs from the latest revision of each page in ``revisions``."""
    return f"""
WITH lines AS (
    SELECT page_id, org_id, product, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM ({clean_pages_sql(revisions)}))
), blocks AS (
    SELECT *, (sum((line[:2] IN ('Q:', 'q:'))::INT) OVER (PARTITION BY page_id ORDER BY line_no) - 1)::INT AS pair_no
    FROM lines
), halves AS (
    SELECT *, bool_or(line[:2] IN ('A:', 'a:')) OVER (PARTITION BY page_id, pair_no ORDER BY line_no) AS in_answer
    FROM blocks WHERE pair_no >= 0
)
SELECT page_id, pair_no, org_id, product,
       trim(substr(string_agg(line, ' ' ORDER BY line_no) FILTER (NOT in_answer), 3), ' ') AS question,
       trim(substr(string_agg(line, ' ' ORDER BY line_no) FILTER (in_answer), 3), ' ') AS answer
FROM halves GROUP BY page_id, pair_no, org_id, product HAVING question <> '' AND answer <> ''"""


CLEAN_PAGES = clean_pages_sql("faq_pages")
QA_CHUNKS = qa_chunks_sql("faq_pages")
CHUNK_TOKENS = tokens_sql("question || ' ' || answer")
QUESTIONS = "SELECT DISTINCT * FROM faq_questions"

PAGES_WITHOUT_CHUNKS = f"""
SELECT page_id, org_id, product FROM ({CLEAN_PAGES}) WHERE page_id NOT IN (SELECT page_id FROM ({QA_CHUNKS}))"""

WINDOW_CHUNKS = f"""
WITH starts AS (
    SELECT *, unnest(range(0, len(words), 160)) AS start
    FROM (SELECT page_id, {tokens_sql("text")} AS words FROM ({CLEAN_PAGES}))
)
SELECT page_id, (start // 160)::INT AS window_no, len(words[start + 1:start + 200])::INT AS token_count,
       array_to_string(words[start + 1:start + 200], ' ') AS text
FROM starts WHERE start = 0 OR start + 40 < len(words)"""


def token_counts_sql(relation: str, tokens_expr: str) -> str:
    """Return SQL for sparse hashed embeddings: one row per non-zero bucket (``place``) with its count (``amount``)."""
    return f"""
SELECT * EXCLUDE (word), ('0x' || md5(word)[:2])::INT AS place, count(*) AS amount
FROM (SELECT *, unnest({tokens_expr}) AS word FROM {relation}) GROUP BY ALL"""


INDEX_VECTORS = f"""
WITH chunks AS MATERIALIZED ({QA_CHUNKS})
SELECT page_id, pair_no, chunks.org_id, chunks.product, list(coalesce(amount, 0)::FLOAT ORDER BY place) AS embedding,
       sqrt(coalesce(sum(amount * amount), 0)) AS norm
FROM (SELECT *, unnest(range(256)) AS place FROM chunks) chunks
LEFT JOIN ({token_counts_sql("chunks", CHUNK_TOKENS)}) counts USING (page_id, pair_no, place)
GROUP BY ALL"""

EXPANDED_QUESTIONS = f"""
WITH asked AS (
    SELECT question_id, org_id, {normalized_text_sql("text")} AS said, list_distinct({tokens_sql("text")}) AS own FROM ({QUESTIONS})
), synonyms AS (
    SELECT org_id, {normalized_text_sql("term")} AS slang, {tokens_sql("detail")} AS meaning FROM glossary WHERE kind = 'synonym'
), related AS (
    SELECT question_id, flatten(list(meaning)) AS more
    FROM asked JOIN synonyms USING (org_id) WHERE {mentions("said", "slang")} GROUP BY question_id
)
SELECT question_id, list_sort(list_distinct(list_concat(own, more))) AS terms, (len(terms) - len(own))::INT AS added
FROM asked LEFT JOIN related USING (question_id)"""


def _top_five_sql(scores_sql: str) -> str:
    return f"""
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, page_id, pair_no))::INT AS hit_rank,
       page_id, pair_no, score
FROM ({scores_sql}) QUALIFY hit_rank <= 5"""


def _search_ctes(questions_sql: str = QUESTIONS, by_product: bool = False) -> str:
    """Return a WITH clause that defines the CTEs asked, chunks, cosine, keyword, hybrid and reranked."""
    product_filter = (
        "q.product IS NULL OR q.product = c.product" if by_product else "true"
    )
    cosine_sql = f"""
        SELECT question_id, page_id, pair_no, sum(q.amount * c.amount) / (q.norm * c.norm) AS score
        FROM asked_entries q JOIN chunk_entries c USING (org_id, place) WHERE {product_filter}
        GROUP BY question_id, page_id, pair_no, q.norm, c.norm"""
    bm25_sql = f"""
        SELECT question_id, page_id, pair_no,
               sum(ln(1 + (total - holders + 0.5e0) / (holders + 0.5e0))
                   * 2.2e0 * f / (f + 1.2e0 * (0.25e0 + 0.75e0 * size / mean_size))) AS score
        FROM (SELECT *, unnest(list_distinct(words)) AS word FROM asked) q
        JOIN postings c USING (org_id, word) JOIN corpora USING (org_id) WHERE {product_filter} GROUP BY ALL"""
    rrf_sql = """
        SELECT question_id, page_id, pair_no, sum(1 / (60 + hit_rank)) AS score
        FROM (FROM cosine UNION ALL FROM keyword) GROUP BY ALL"""
    return f"""
WITH asked AS MATERIALIZED (SELECT *, {tokens_sql("text")} AS words FROM ({questions_sql})),
chunks AS MATERIALIZED (SELECT *, {CHUNK_TOKENS} AS words FROM ({QA_CHUNKS})),
asked_entries AS (
    SELECT *, sqrt(sum(amount * amount) OVER (PARTITION BY question_id)) AS norm
    FROM ({token_counts_sql("(SELECT question_id, org_id, product, words FROM asked)", "words")})
), chunk_entries AS (
    SELECT *, sqrt(sum(amount * amount) OVER (PARTITION BY page_id, pair_no)) AS norm
    FROM ({token_counts_sql("(SELECT page_id, pair_no, org_id, product, words FROM chunks)", "words")})
), corpora AS (SELECT org_id, count(*) AS total, avg(len(words)) AS mean_size FROM chunks GROUP BY org_id),
postings AS (
    SELECT *, count(*) OVER (PARTITION BY org_id, word) AS holders
    FROM (SELECT *, count(*) AS f
          FROM (SELECT page_id, pair_no, org_id, product, len(words) AS size, unnest(words) AS word FROM chunks)
          GROUP BY ALL)
), cosine AS ({_top_five_sql(cosine_sql)}), keyword AS ({_top_five_sql(bm25_sql)}), hybrid AS ({_top_five_sql(rrf_sql)}),
rescored AS (
    SELECT question_id, page_id, pair_no, hit_rank AS first_rank, {tokens_sql("question")} AS own,
           len(list_intersect(asked.words, own)) / len(list_distinct(asked.words || own)) AS score
    FROM (SELECT * EXCLUDE (score) FROM hybrid) JOIN asked USING (question_id) JOIN chunks USING (page_id, pair_no)
), reranked AS (
    SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, first_rank))::INT AS hit_rank,
           page_id, pair_no, score, first_rank
    FROM rescored QUALIFY hit_rank <= 3
)"""


COSINE_HITS = f"{_search_ctes()} SELECT * FROM cosine"
PRODUCT_COSINE_HITS = f"{_search_ctes(by_product=True)} SELECT * FROM cosine"
KEYWORD_HITS = f"{_search_ctes()} SELECT * FROM keyword"
HYBRID_HITS = f"{_search_ctes()} SELECT * FROM hybrid"
RERANKED_HITS = f"{_search_ctes()} SELECT * FROM reranked"

RETRIEVAL_COMPARISON = f"""{_search_ctes()}, rankings AS (
    SELECT 'vector' AS method, * FROM cosine
    UNION ALL SELECT 'vector by product', * FROM ({PRODUCT_COSINE_HITS})
    UNION ALL SELECT 'keyword', * FROM keyword
    UNION ALL SELECT 'hybrid', * FROM hybrid
    UNION ALL SELECT 'hybrid reranked', question_id,
                     row_number() OVER (PARTITION BY question_id ORDER BY score DESC, first_rank), page_id, pair_no, 0
              FROM rescored
), trials AS (
    SELECT question_id, tester_page_id AS page_id,
           unnest(['vector', 'vector by product', 'keyword', 'hybrid', 'hybrid reranked']) AS method
    FROM asked WHERE tester_page_id IS NOT NULL
)
SELECT method, count(*) AS questions, count(*) FILTER (place = 1) / count(*) AS first_hit_rate,
       count(place) / count(*) AS hit_rate, coalesce(sum(1 / place), 0) / count(*) AS mean_reciprocal_rank
FROM (SELECT method, question_id, min(hit_rank) AS place
      FROM trials LEFT JOIN rankings USING (method, question_id, page_id) GROUP BY ALL)
GROUP BY method"""

CONTEXT_PROMPTS = f"""{_search_ctes()}
SELECT question_id, count(*)::INT AS chunk_count,
       'Answer only from the context. If the answer is not there, say so.' || chr(10)
           || string_agg('[' || hit_rank || '] Q: ' || question || ' A: ' || answer, chr(10) ORDER BY hit_rank)
           || chr(10) || 'Question: ' || text AS prompt
FROM cosine JOIN chunks USING (page_id, pair_no) JOIN asked USING (question_id)
GROUP BY question_id, text HAVING round(max(score), 9) >= 0.4e0"""

GUARDRAIL_SWEEP = f"""{_search_ctes()}, outcomes AS (
    SELECT *, coalesce(round(score, 9) >= threshold_pct / 100, false) AS passes
    FROM (SELECT unnest(generate_series(0, 100, 5))::INT AS threshold_pct)
    LEFT JOIN (FROM asked LEFT JOIN (FROM cosine WHERE hit_rank = 1) USING (question_id)) ON true
)
SELECT threshold_pct, count(*) FILTER (passes) AS answered, count(question_id) FILTER (NOT passes) AS declined,
       count(tester_page_id) FILTER (passes) AS tested,
       count(*) FILTER (passes AND tester_page_id = page_id) AS correct, correct / nullif(tested, 0) AS accuracy
FROM outcomes GROUP BY threshold_pct"""


def _answers_sql(ranking_cte: str) -> str:
    return f"""
SELECT judged.*, answer, page_id, pair_no
FROM (SELECT question_id, coalesce(round(score, 9) >= 0.4e0, false) AS answered, score AS best_score
      FROM asked LEFT JOIN (FROM cosine WHERE hit_rank = 1) USING (question_id)) judged
LEFT JOIN (FROM {ranking_cte} JOIN chunks USING (page_id, pair_no) WHERE hit_rank = 1) cited
       ON judged.question_id = cited.question_id AND answered"""


ANSWERS = _search_ctes() + _answers_sql("cosine")

_SEARCH_TERMS = f"""
SELECT question_id, org_id, product, array_to_string(terms, ' ') AS text
FROM ({QUESTIONS}) JOIN ({EXPANDED_QUESTIONS}) USING (question_id)"""

REFINED_ANSWERS = _search_ctes(_SEARCH_TERMS, by_product=True) + _answers_sql(
    "reranked"
)

ANSWER_EVALUATION = f"""{_search_ctes()}, pages AS (
    SELECT page_id AS tester_page_id, {shingles_sql("words", 3)} AS page_runs
    FROM (SELECT page_id, {tokens_sql("text")} AS words FROM ({CLEAN_PAGES}))
), tests AS (
    SELECT question_id, org_id, answered, tester_page_id, tester_reply, {tokens_sql("answer")} AS said,
           list_distinct({tokens_sql("tester_reply")}) AS expected,
           EXISTS (FROM cosine WHERE cosine.question_id = asked.question_id AND cosine.page_id = tester_page_id) AS hit
    FROM asked JOIN ({_answers_sql("cosine")}) answers USING (question_id) WHERE tester_page_id IS NOT NULL
)
SELECT org_id, count(*) AS questions, count(*) FILTER (answered) AS answered, avg(hit::INT) AS hit_rate,
       avg(2 * len(list_intersect(said, expected)) / greatest(len(list_distinct(said)) + len(expected), 1))
           FILTER (tester_reply IS NOT NULL) AS relevance,
       avg(len(list_intersect(runs, coalesce(page_runs, []))) / len(runs)) FILTER (len(runs) > 0) AS faithfulness
FROM (SELECT *, {shingles_sql("said", 3)} AS runs FROM tests) LEFT JOIN pages USING (tester_page_id)
GROUP BY org_id"""

ENTITIES = f"SELECT DISTINCT org_id, {normalized_text_sql('term')} AS name FROM glossary WHERE kind = 'entity'"

ENTITY_EDGES = f"""
WITH found AS MATERIALIZED (
    SELECT org_id, page_id, pair_no, name
    FROM (SELECT *, {normalized_text_sql("question")} AS asks, {normalized_text_sql("answer")} AS tells FROM ({QA_CHUNKS}))
    JOIN ({ENTITIES}) USING (org_id) WHERE {mentions("asks", "name")} OR {mentions("tells", "name")}
)
SELECT org_id, a.name AS entity_a, b.name AS entity_b, count(*) AS weight, min(page_id) AS page_id,
       first(pair_no ORDER BY page_id, pair_no) AS pair_no
FROM found a JOIN found b USING (org_id, page_id, pair_no) WHERE a.name < b.name
GROUP BY ALL"""

ENTITY_COMPONENTS = f"""
WITH RECURSIVE edges AS MATERIALIZED (FROM ({ENTITY_EDGES}) WHERE weight >= 2),
links AS MATERIALIZED (
    SELECT org_id, entity_a AS entity, entity_b AS neighbour, weight FROM edges
    UNION ALL SELECT org_id, entity_b, entity_a, weight FROM edges
), reach AS (
    SELECT org_id, entity AS origin, entity FROM links
    UNION SELECT org_id, origin, neighbour FROM reach JOIN links USING (org_id, entity)
)
SELECT org_id, group_name, count(*) AS entity_count, (sum(degree) // 2)::BIGINT AS edge_count,
       (sum(strength) // 2)::BIGINT AS total_weight, list(entity ORDER BY strength DESC, entity)[:5] AS top_entities
FROM (SELECT org_id, entity, min(origin) AS group_name FROM reach GROUP BY ALL)
JOIN (SELECT org_id, entity, count(*) AS degree, sum(weight) AS strength FROM links GROUP BY ALL) USING (org_id, entity)
GROUP BY org_id, group_name"""

PASSAGE_HITS = f"""
WITH chunks AS MATERIALIZED ({QA_CHUNKS}), passages AS MATERIALIZED (
    SELECT page_id, pair_no, org_id, 'pair' AS kind, answer AS passage, {CHUNK_TOKENS} AS words FROM chunks
    UNION ALL
    SELECT page_id, window_no, org_id, 'window', windows.text, string_split(windows.text, ' ')
    FROM ({WINDOW_CHUNKS}) windows JOIN ({PAGES_WITHOUT_CHUNKS}) USING (page_id)
), asked_entries AS (
    SELECT *, sqrt(sum(amount * amount) OVER (PARTITION BY question_id)) AS norm
    FROM ({token_counts_sql(f"(SELECT question_id, org_id, text FROM ({QUESTIONS}))", tokens_sql("text"))})
), passage_entries AS (
    SELECT *, sqrt(sum(amount * amount) OVER (PARTITION BY page_id, pair_no)) AS norm
    FROM ({token_counts_sql("(SELECT page_id, pair_no, org_id, words FROM passages)", "words")})
), scores AS (
    SELECT question_id, page_id, pair_no, sum(q.amount * p.amount) / (q.norm * p.norm) AS score
    FROM asked_entries q JOIN passage_entries p USING (org_id, place)
    GROUP BY question_id, page_id, pair_no, q.norm, p.norm
)
SELECT question_id, hit_rank, page_id, kind, pair_no AS passage_no, score, passage
FROM ({_top_five_sql("FROM scores")}) JOIN passages USING (page_id, pair_no)"""

TOPIC_CHUNKS = f"""
WITH pages AS MATERIALIZED (
    SELECT page_id, {tokens_sql("text")} AS words, regexp_split_to_array(text, '[.!?\\n]') AS parts FROM ({CLEAN_PAGES})
), ends AS (
    SELECT DISTINCT page_id, (sum(len({tokens_sql("part")})) OVER (PARTITION BY page_id ORDER BY part_no))::INT AS place
    FROM (SELECT page_id, generate_subscripts(parts, 1) AS part_no, unnest(parts) AS part FROM pages)
), sides AS (
    SELECT page_id, place, word, count(*) FILTER (step < 20) AS earlier, count(*) FILTER (step >= 20) AS later
    FROM (SELECT page_id, place, unnest(words[place - 19:place + 20]) AS word, unnest(range(40)) AS step
          FROM ends JOIN pages USING (page_id) WHERE place BETWEEN 20 AND len(words) - 20)
    GROUP BY ALL
), gaps AS MATERIALIZED (
    SELECT *, median(cohesion) OVER (PARTITION BY page_id) AS middle
    FROM (SELECT page_id, place,
                 round(sum(earlier * later) / sqrt(sum(earlier * earlier) * sum(later * later)), 9) AS cohesion
          FROM sides GROUP BY ALL)
), starts AS (
    SELECT page_id, place FROM gaps own WHERE cohesion < middle AND NOT EXISTS (
        FROM gaps other WHERE other.page_id = own.page_id AND abs(other.place - own.place) < 20
                          AND (other.cohesion, other.place) < (own.cohesion, own.place))
    UNION ALL SELECT page_id, 0 FROM pages WHERE len(words) > 0
), pieces AS (
    SELECT page_id, (row_number() OVER page - 1)::INT AS chunk_no,
           words[place + 1:coalesce(lead(place) OVER page, len(words))] AS piece
    FROM starts JOIN pages USING (page_id) WINDOW page AS (PARTITION BY page_id ORDER BY place)
)
SELECT page_id, chunk_no, len(piece)::INT AS token_count, array_to_string(piece, ' ') AS text FROM pieces"""

# DuckDB's levenshtein() operates on bytes, so first map each distinct character in the pair to a single byte.
_EDIT_DISTANCE = """levenshtein(
    array_to_string(list_transform(string_split(token, ''), lambda sign: chr(list_position(signs, sign))), ''),
    array_to_string(list_transform(string_split(word, ''), lambda sign: chr(list_position(signs, sign))), ''))"""

REPAIRED_TEXTS = rf"""
WITH vocabulary AS MATERIALIZED (
    SELECT org_id, word, count(*) AS frequency
    FROM (SELECT org_id, unnest({CHUNK_TOKENS}) AS word FROM ({QA_CHUNKS})) GROUP BY ALL
), said AS MATERIALIZED (
    SELECT question_id, org_id, generate_subscripts(words, 1) AS place, unnest(words) AS token
    FROM (SELECT *, {tokens_sql("text")} AS words FROM ({QUESTIONS}))
), typos AS (
    SELECT org_id, token FROM said WHERE length(token) >= 4 AND NOT regexp_matches(token, '\pN')
    EXCEPT SELECT org_id, word FROM vocabulary
    EXCEPT SELECT org_id, unnest({tokens_sql("term")}) FROM glossary WHERE kind = 'synonym'
), compared AS MATERIALIZED (
    SELECT *, list_sort(list_distinct(string_split(token || word, ''))) AS signs
    FROM typos JOIN vocabulary USING (org_id) WHERE abs(length(token) - length(word)) <= 2
), nearest AS (
    SELECT org_id, token, first(word ORDER BY edits, frequency DESC, word) AS word
    FROM (SELECT *, {_EDIT_DISTANCE} AS edits FROM compared) WHERE edits <= if(length(token) >= 8, 2, 1) GROUP BY ALL
)
SELECT question_id, coalesce(string_agg(coalesce(word, token), ' ' ORDER BY place), '') AS repaired,
       count(word)::INT AS repairs
FROM ({QUESTIONS}) LEFT JOIN said USING (question_id, org_id) LEFT JOIN nearest USING (org_id, token)
GROUP BY question_id"""

_REWRITTEN_QUESTIONS = f"SELECT question_id, org_id, product, repaired AS text FROM ({QUESTIONS}) JOIN mended USING (question_id)"

REPAIRED_QUESTIONS = f"""
WITH mended AS MATERIALIZED ({REPAIRED_TEXTS})
SELECT question_id, repaired, repairs, page_id, pair_no
FROM mended LEFT JOIN ({_search_ctes(_REWRITTEN_QUESTIONS)} FROM cosine WHERE hit_rank = 1) USING (question_id)"""


def _hit_rate_gain_sql(corrected_sql: str, method: str) -> str:
    """Return SQL comparing hit rates of the original test questions and the corrected ones, labelled ``method``."""
    return f"""
WITH mended AS MATERIALIZED ({corrected_sql}), hits AS (
    SELECT 'as asked' AS method, * FROM ({_search_ctes()} FROM cosine)
    UNION ALL SELECT '{method}', * FROM ({_search_ctes(_REWRITTEN_QUESTIONS)} FROM cosine)
), found AS (
    SELECT method, question_id, min(hit_rank) AS found_at
    FROM (SELECT question_id, tester_page_id AS page_id, unnest(['as asked', '{method}']) AS method
          FROM ({QUESTIONS}) WHERE tester_page_id IS NOT NULL)
    LEFT JOIN hits USING (method, question_id, page_id) GROUP BY ALL
)
SELECT method, count(*) AS questions, count(*) FILTER (found_at = 1) / count(*) AS first_hit_rate,
       count(found_at) / count(*) AS hit_rate, avg(coalesce(1 / found_at, 0)) AS mean_reciprocal_rank
FROM found GROUP BY method"""


REPAIR_GAIN = _hit_rate_gain_sql(REPAIRED_TEXTS, "repaired")

REWRITTEN_TEXTS = rf"""
WITH pairs AS MATERIALIZED (
    SELECT org_id, words[place] AS word, words[place + 1] AS successor, count(*) AS together
    FROM (SELECT *, generate_subscripts(words, 1) AS place
          FROM (SELECT org_id, {CHUNK_TOKENS} AS words FROM ({QA_CHUNKS})))
    GROUP BY ALL
), vocabulary AS MATERIALIZED (SELECT org_id, word, sum(together) AS frequency FROM pairs GROUP BY ALL),
said AS MATERIALIZED (
    SELECT question_id, org_id, place, words[place - 1] AS earlier, words[place] AS token, words[place + 1] AS later
    FROM (SELECT *, generate_subscripts(words, 1) AS place
          FROM (SELECT question_id, org_id, {tokens_sql("text")} AS words FROM ({QUESTIONS})))
), strangers AS MATERIALIZED (
    SELECT org_id, token FROM said WHERE NOT regexp_matches(token, '\pN')
    EXCEPT SELECT org_id, word FROM vocabulary
    EXCEPT SELECT org_id, unnest({tokens_sql("term")}) FROM glossary WHERE kind = 'synonym'
), typos AS (FROM strangers WHERE length(token) >= 4), compared AS MATERIALIZED (
    SELECT *, list_sort(list_distinct(string_split(token || word, ''))) AS signs
    FROM typos JOIN vocabulary USING (org_id) WHERE abs(length(token) - length(word)) <= 2
), swaps AS (
    SELECT org_id, token, left(token, cut - 1) || token[cut + 1] || token[cut] || substr(token, cut + 2) AS word
    FROM (SELECT *, unnest(range(1, length(token))) AS cut FROM typos)
), readings AS (
    SELECT org_id, token, reading, min(edits) AS edits
    FROM (SELECT org_id, token, word AS reading, {_EDIT_DISTANCE} AS edits FROM compared
          UNION ALL SELECT org_id, token, word, 1 FROM swaps JOIN vocabulary USING (org_id, word)
          UNION ALL SELECT org_id, token, word || ' ' || successor, 1
                    FROM (SELECT *, word || successor AS token FROM pairs) JOIN typos USING (org_id, token))
    WHERE edits <= if(length(token) >= 8, 2, 1) GROUP BY ALL
), steps AS (
    SELECT question_id, org_id, place, reading, edits, unnest(run) AS word, unnest(run[2:]) AS successor
    FROM (SELECT *, [earlier] || string_split(reading, ' ') || [later] AS run
          FROM said JOIN readings USING (org_id, token))
), scored AS (
    SELECT question_id, place, reading,
           round(edits * ln(0.01e0) + sum(ln((coalesce(together, 0) + 5 * ((coalesce(alone, 0) + 1) / (total + 1)))
                                             / (coalesce(frequency, 0) + 5))), 9) AS score
    FROM steps JOIN (SELECT org_id, sum(frequency) AS total FROM vocabulary GROUP BY ALL) USING (org_id)
    LEFT JOIN vocabulary USING (org_id, word) LEFT JOIN pairs USING (org_id, word, successor)
    LEFT JOIN (SELECT org_id, word AS successor, frequency AS alone FROM vocabulary) USING (org_id, successor)
    WHERE successor IS NOT NULL GROUP BY question_id, place, reading, edits
), chosen AS (
    SELECT question_id, place, first(reading ORDER BY score DESC, reading) AS reading FROM scored GROUP BY ALL
), spaces AS MATERIALIZED (
    SELECT DISTINCT question_id, place, word
    FROM (SELECT question_id, org_id, place, token || later AS word, unnest([token, later]) AS half FROM said)
    JOIN vocabulary USING (org_id, word) JOIN (SELECT org_id, token AS half FROM strangers) USING (org_id, half)
), wholes AS MATERIALIZED (
    FROM spaces ANTI JOIN (SELECT question_id, place + 1 AS place FROM spaces) USING (question_id, place)
), kept AS (FROM said ANTI JOIN (SELECT question_id, place + 1 AS place FROM wholes) USING (question_id, place))
SELECT question_id, coalesce(string_agg(coalesce(word, reading, token), ' ' ORDER BY place), '') AS repaired,
       count(coalesce(word, reading))::INT AS repairs
FROM ({QUESTIONS}) LEFT JOIN kept USING (question_id, org_id)
LEFT JOIN wholes USING (question_id, place) LEFT JOIN chosen USING (question_id, place)
GROUP BY question_id"""

REWRITTEN_ANSWERS = f"""
WITH mended AS MATERIALIZED ({REWRITTEN_TEXTS})
SELECT answers.*, repaired AS rewritten, repairs
FROM ({_search_ctes(_REWRITTEN_QUESTIONS)} {_answers_sql("cosine")}) answers JOIN mended USING (question_id)"""

REWRITE_GAIN = f"FROM ({REPAIR_GAIN}) UNION ALL FROM ({_hit_rate_gain_sql(REWRITTEN_TEXTS, 'rewritten')}) WHERE method = 'rewritten'"
