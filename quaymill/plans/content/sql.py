"""DuckDB SQL equivalents of the content queries."""

from quaymill.plans.text_sql import tokens_sql, shingles_sql

IS_PENDING = "coalesce(topic, '') <> '' AND coalesce(blog_link, '') = ''"

PENDING_PROMPTS = f"""
SELECT row_index, category, topic,
       'Write a ~700-word blog post. Category: ' || coalesce(category, '') || '. Topic: ' || topic
           || '. Include a title, intro, 3-4 sections, conclusion.' AS prompt
FROM topics WHERE {IS_PENDING}"""

NEXT_TOPICS = f"""
SELECT row_index, (row_number() OVER (ORDER BY row_index))::INT AS queue_position, category, topic
FROM topics WHERE {IS_PENDING} QUALIFY queue_position <= 100"""

DRAFTS = f"""
SELECT row_index,
       CASE WHEN category IS NULL THEN NULL WHEN replace(topic, ' ', '') = '' THEN ''
            ELSE '# ' || topic || chr(10) || chr(10) || '[' || category || '] Full ~700 word blog body here...'
       END AS draft,
       category IS NULL AS failed, CASE WHEN category IS NULL THEN 'write: the topic has no category' END AS error
FROM topics WHERE {IS_PENDING}"""

PUBLISHING_OUTCOMES = f"""
SELECT *, CASE WHEN failed THEN 'write' WHEN draft <> '' AND length(topic) > 200 THEN 'doc' END AS stage,
       CASE WHEN failed IS NULL THEN 'untouched' WHEN stage IS NOT NULL THEN 'failed'
            WHEN draft = '' THEN 'skipped' ELSE 'completed' END AS status,
       'doc://' || sha256(row_index || ':' || topic) AS link
FROM topics LEFT JOIN ({DRAFTS}) drafts USING (row_index)"""

PUBLISHED_SHEET = f"""
SELECT row_index, status, stage, if(status = 'completed', '20/07/2025', updated_date) AS updated_date,
       if(status = 'completed', link, blog_link) AS blog_link
FROM ({PUBLISHING_OUTCOMES})"""

ERROR_LEDGER = f"""
SELECT row_index, coalesce(error, 'doc: the title is over 200 characters long') AS error
FROM ({PUBLISHING_OUTCOMES}) WHERE status = 'failed'"""

RUN_SUMMARY = f"""
SELECT count(*) FILTER (status = 'completed') AS completed, count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'skipped') AS skipped
FROM ({PUBLISHING_OUTCOMES})"""

RESTORED_LINKS = f"""
WITH links AS (
    SELECT row_index, doc_url FROM blog_posts WHERE doc_url <> ''
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY created_at DESC, post_id DESC) = 1
)
SELECT row_index, category, topic, if(changed, '20/07/2025', updated_date) AS updated_date,
       if(changed, doc_url, blog_link) AS blog_link, changed
FROM (SELECT *, {IS_PENDING} AND doc_url IS NOT NULL AS changed FROM topics LEFT JOIN links USING (row_index))"""

STRUCTURE_CHECKS = f"""
SELECT post_id, len({tokens_sql("body")})::INT AS word_count, word_count BETWEEN 500 AND 900 AS in_band,
       len(list_filter(string_split(coalesce(body, ''), chr(10)), lambda line: regexp_matches(line, '^#{{1,6}} ')))::INT
           AS heading_count,
       heading_count > 0 AS has_headings
FROM blog_posts"""

_SENTENCE_SPLITS = r"regexp_split_to_array(coalesce(body, ''), '[.!?\n]')"

READABILITY = f"""
SELECT post_id, len(terms)::INT AS words,
       len(list_filter({_SENTENCE_SPLITS}, lambda piece: len({tokens_sql("piece")}) > 0))::INT AS sentences,
       coalesce(list_sum(list_transform(terms, lambda term: greatest(len(regexp_extract_all(term, '[aeiouy]+')), 1))),
                0)::INT AS syllables,
       206.835e0 - 1.015e0 * words / nullif(sentences, 0) - 84.6e0 * syllables / nullif(words, 0) AS flesch
FROM (SELECT *, {tokens_sql("body")} AS terms FROM blog_posts)"""

KEYWORD_COVERAGE = f"""
SELECT post_id, len(wanted)::INT AS keywords, len(list_intersect(wanted, used))::INT AS covered,
       covered / nullif(keywords, 0) AS coverage,
       list_sort(list_filter(wanted, lambda keyword: NOT list_contains(used, keyword))) AS missing
FROM (SELECT post_id, list_distinct({tokens_sql("topic")}) AS wanted, {tokens_sql("body")} AS used FROM blog_posts)"""

GROUNDEDNESS = f"""
WITH pieces AS (
    SELECT post_id, generate_subscripts(parts, 1) AS piece_no, unnest(parts) AS piece
    FROM (SELECT post_id, {_SENTENCE_SPLITS} AS parts FROM blog_posts)
), said AS (
    SELECT post_id, piece_no, unnest({shingles_sql("words", 3)}) AS run
    FROM (SELECT *, {tokens_sql("piece")} AS words FROM pieces)
), given AS (
    SELECT post_id, unnest({shingles_sql("words", 3)}) AS run, true AS found
    FROM (SELECT post_id, {tokens_sql("source_text")} AS words FROM blog_posts)
), verdicts AS (
    SELECT post_id, 2 * count(found) >= count(*) AS holds
    FROM said LEFT JOIN given USING (post_id, run) GROUP BY post_id, piece_no
)
SELECT post_id, count(holds)::INT AS sentences,
       CASE WHEN count(source_text) > 0 THEN count(*) FILTER (holds) END::INT AS supported,
       supported / nullif(sentences, 0) AS groundedness
FROM blog_posts LEFT JOIN verdicts USING (post_id)
GROUP BY post_id"""

POST_METRICS = f"""
SELECT post_id, in_band, has_headings, heading_count, flesch, coverage, groundedness
FROM ({STRUCTURE_CHECKS}) JOIN ({READABILITY}) USING (post_id)
JOIN ({KEYWORD_COVERAGE}) USING (post_id) JOIN ({GROUNDEDNESS}) USING (post_id)"""


def _rubric_score_sql(metric: str, *thresholds: float) -> str:
    return "1 + " + " + ".join(
        f"({metric} >= {threshold}::DOUBLE)::INT" for threshold in thresholds
    )


RUBRIC_SCORES = f"""
SELECT post_id, {_rubric_score_sql("coverage", 0.2, 0.4, 0.6, 0.8)} AS relevance,
       {_rubric_score_sql("heading_count", 1, 2, 3, 4)} AS structure,
       {_rubric_score_sql("groundedness", 0.2, 0.4, 0.6, 0.8)} AS grounding,
       {_rubric_score_sql("flesch", 10, 30, 50, 70)} AS readability,
       least(relevance, structure, grounding, readability) < 3 AS flagged
FROM ({POST_METRICS})"""

NEAR_DUPLICATES = f"""
WITH runs AS MATERIALIZED (
    SELECT post_id, len(shingles) AS size, unnest(shingles) AS run
    FROM (SELECT post_id, {shingles_sql("words", 5)} AS shingles
          FROM (SELECT post_id, {tokens_sql("body")} AS words FROM blog_posts))
)
SELECT a.post_id AS post_a, b.post_id AS post_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM runs a JOIN runs b ON a.run = b.run AND a.post_id < b.post_id
GROUP BY a.post_id, b.post_id, a.size, b.size
HAVING similarity >= 0.8e0"""

QUALITY_REVIEW = f"""
SELECT post_id, in_band, has_headings, flesch, coverage, groundedness,
       least(relevance, structure, grounding, readability) AS lowest_score, duplicate_of,
       NOT in_band OR NOT has_headings OR flagged OR duplicate_of IS NOT NULL AS needs_review
FROM ({POST_METRICS}) JOIN ({RUBRIC_SCORES}) USING (post_id)
LEFT JOIN (SELECT post_b AS post_id, min(post_a) AS duplicate_of FROM ({NEAR_DUPLICATES}) GROUP BY ALL)
USING (post_id)"""

JUDGE_CALIBRATION = f"""
WITH counted AS (
    SELECT count(*) AS audited, count(*) FILTER (judge AND human) AS both_accept,
           count(*) FILTER (NOT judge AND NOT human) AS both_reject,
           count(*) FILTER (judge AND NOT human) AS judge_only, count(*) FILTER (human AND NOT judge) AS human_only,
           avg((judge = human)::INT) AS agreement,
           avg(judge::INT) * avg(human::INT) + (1 - avg(judge::INT)) * (1 - avg(human::INT)) AS chance
    FROM (SELECT NOT flagged AS judge, human_verdict = 1 AS human
          FROM ({RUBRIC_SCORES}) JOIN blog_posts USING (post_id) WHERE human_verdict IN (0, 1))
)
SELECT * EXCLUDE (chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa FROM counted"""
