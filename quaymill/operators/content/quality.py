"""Automated post quality checks, rubric scoring, and calibration against human auditors.

Every check is a row-level transformation, so any number of them run in a single pass without a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions import text
from quaymill.functions.backends import LanguageModel, call_backend
from quaymill.functions.ratios import rate_where

Judge = Callable[[Column], Column]
"""Maps a struct of a post's columns and quality metrics to a struct of its four rubric scores."""

# Maps each rubric criterion to its metric and the thresholds for scores of 2, 3, 4 and 5.
RUBRIC = {
    "relevance": ("coverage", (0.2, 0.4, 0.6, 0.8)),
    "structure": ("heading_count", (1, 2, 3, 4)),
    "grounding": ("groundedness", (0.2, 0.4, 0.6, 0.8)),
    "readability": ("flesch", (10, 30, 50, 70)),
}
MIN_PASSING_SCORE = 3

JUDGING_PROMPT = """\
Score this blog post from 1 (poor) to 5 (excellent) on relevance to its topic, structure, factual grounding in its \
source, and readability. Reply with only a JSON object with the keys relevance, structure, grounding and readability. \
Without a source, grounding is null.
Topic: {topic}
Source: {source}
Post: {body}"""


def _word_count(text_col: Column | str) -> Column:
    return F.regexp_count(text.null_to_empty(text_col), F.lit(text.TOKEN))


def check_word_count(
    posts: DataFrame, min_words: int = 500, max_words: int = 900
) -> DataFrame:
    """Add ``word_count`` and ``in_band``, whether it is in the allowed range around the 700-word target."""
    return posts.withColumn("word_count", _word_count("body")).withColumn(
        "in_band", F.col("word_count").between(min_words, max_words)
    )


def check_headings(posts: DataFrame) -> DataFrame:
    """Add ``heading_count``, the number of Markdown headings, and ``has_headings``."""
    heading_count = F.regexp_count(text.null_to_empty("body"), F.lit("(?dm)^#{1,6} "))
    return posts.withColumn("heading_count", heading_count).withColumn(
        "has_headings", F.col("heading_count") > 0
    )


def compute_readability(posts: DataFrame) -> DataFrame:
    """Add ``words``, ``sentences``, ``syllables`` and the ``flesch`` reading ease score (valid for English only).

    Each sequence of consecutive vowels counts as one syllable, as does a word with no vowels.
    """
    sentence_pattern = f"[{text.TOKEN_CHARACTERS}][^{text.SENTENCE_TERMINATORS}]*"
    syllable_pattern = "[aeiouy]+|(?<![^ ])[^aeiouy ]++(?![^ ])"
    counts = {
        "words": _word_count("body"),
        "sentences": F.regexp_count(
            text.null_to_empty("body"), F.lit(sentence_pattern)
        ),
        "syllables": F.regexp_count(
            text.normalize_text("body"), F.lit(syllable_pattern)
        ),
    }
    flesch = (
        206.835
        - F.try_divide(1.015 * F.col("words"), "sentences")
        - F.try_divide(84.6 * F.col("syllables"), "words")
    )
    return posts.withColumns(counts).withColumn("flesch", flesch)


def compute_keyword_coverage(posts: DataFrame, topic_col: str = "topic") -> DataFrame:
    """Add the counts of topic ``keywords`` and those ``covered`` by the body, their ratio, and the ``missing`` ones."""
    keywords = text.distinct_tokens(topic_col)
    missing = F.sort_array(F.array_except(keywords, text.tokenize("body")))
    return (
        posts.withColumns({"keywords": F.size(keywords), "missing": missing})
        .withColumn("covered", F.col("keywords") - F.size("missing"))
        .withColumn("coverage", F.try_divide("covered", "keywords"))
    )


def compute_groundedness(
    posts: DataFrame, shingle_size: int = 3, threshold: float = 0.5
) -> DataFrame:
    """Add the counts of ``statements`` and of those ``supported`` by the source, and their ratio, ``groundedness``.

    A statement is a sentence of at least ``shingle_size`` words. It is supported when the fraction of its shingles
    found in ``source_text`` is at least ``threshold``. Without a source, ``supported`` and ``groundedness`` are null.
    """

    def to_shingles(text_col: Column) -> Column:
        return text.shingle_hashes(text.tokenize(text_col), shingle_size)

    statements = F.filter(
        text.sentences("body"), lambda sentence: _word_count(sentence) >= shingle_size
    )
    supported = text.let(
        F.transform("_said", to_shingles),
        lambda sets: _count_covered_sets(sets, F.col("_source"), threshold),
    )
    return (
        posts.withColumns(
            {"_said": statements, "_source": to_shingles(F.col("source_text"))}
        )
        .withColumns(
            {
                "statements": F.size("_said"),
                "supported": F.when(F.isnotnull("source_text"), supported),
            }
        )
        .withColumn("groundedness", F.try_divide("supported", "statements"))
        .drop("_said", "_source")
    )


def _count_covered_sets(sets: Column, source: Column, threshold: float) -> Column:
    """Count the small ``sets`` that have at least a ``threshold`` fraction of their elements in the large ``source``.

    Scanning the source once per set would be quadratic for long posts, so the sets are processed in blocks. Each block
    is intersected with the full source once, and its sets are then compared only with that intersection.
    """

    def count_covered_in_block(block: Column) -> Column:
        return text.let(
            F.array_intersect(source, F.flatten(block)),
            lambda matches: F.size(
                F.filter(
                    block,
                    lambda s: text.intersection_size(matches, s)
                    >= threshold * F.size(s),
                )
            ),
        )

    block_size = F.sqrt(F.size(sets)).cast("int") + 1
    blocks = F.transform(
        F.sequence(F.lit(1), block_size * block_size, block_size),
        lambda start: F.slice(sets, start, block_size),
    )
    return F.aggregate(
        blocks, F.lit(0), lambda acc, block: acc + count_covered_in_block(block)
    )


def compute_quality_metrics(posts: DataFrame) -> DataFrame:
    """Add the columns of all five quality checks."""
    return compute_groundedness(
        compute_keyword_coverage(
            compute_readability(check_headings(check_word_count(posts)))
        )
    )


def measure_judge(post: Column) -> Column:
    """Default judge that needs no model. Each criterion scores 1, plus 1 for each threshold its metric reaches."""
    return F.struct(
        *[
            sum(
                ((post[metric] >= threshold).cast("int") for threshold in thresholds),
                F.lit(1),
            ).alias(criterion)
            for criterion, (metric, thresholds) in RUBRIC.items()
        ]
    )


def make_llm_judge(model: LanguageModel, template: str = JUDGING_PROMPT) -> Judge:
    """Create a judge backed by a language model. A failed call or an unparseable response yields null scores."""

    def judge(post: Column) -> Column:
        prompt = text.fill_template(
            template, topic=post["topic"], source=post["source_text"], body=post["body"]
        )
        response_json = F.regexp_extract(
            call_backend(model, prompt)["text"], r"\{[^{}]*\}", 0
        )
        return F.from_json(
            response_json, ", ".join(f"{criterion} int" for criterion in RUBRIC)
        )

    return judge


def score_with_rubric(
    post_metrics: DataFrame,
    judge: Judge = measure_judge,
    min_score: int = MIN_PASSING_SCORE,
) -> DataFrame:
    """Add the four 1-5 rubric scores, the ``lowest_score``, and ``flagged`` if that is null or below ``min_score``."""
    scores = {criterion: F.col("_scores")[criterion] for criterion in RUBRIC}
    return (
        post_metrics.withColumn("_scores", judge(F.struct(*post_metrics.columns)))
        .withColumns(
            {
                criterion: F.when(score.between(1, 5), score)
                for criterion, score in scores.items()
            }
        )
        .withColumn("lowest_score", F.least(*RUBRIC))
        .withColumn(
            "flagged", F.coalesce(F.col("lowest_score") < min_score, F.lit(True))
        )
        .drop("_scores")
    )


def flag_audit_sample(
    df: DataFrame, key: str, fraction: float = 0.075, seed: int = 42
) -> DataFrame:
    """Add a ``sampled`` flag based on a hash of the seed and the row's key, so reruns select the same rows."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2.0**53
    return df.withColumn("sampled", uniform_hash < fraction)


def is_audited() -> Column:
    """Return whether a human auditor has accepted (1) or rejected (0) the post."""
    return F.coalesce(F.col("human_verdict").isin(0, 1), F.lit(False))


def review_reasons() -> Column:
    """Return the reasons a scored post needs manual review, or an empty array if there are none."""
    reasons = {
        "length": ~F.col("in_band"),
        "no headings": ~F.col("has_headings"),
        "low score": F.col("flagged"),
        "duplicate": F.col("duplicate_of").isNotNull(),
    }
    return F.array_compact(
        F.array(*[F.when(condition, reason) for reason, condition in reasons.items()])
    )


def compute_judge_calibration(scored_posts: DataFrame) -> DataFrame:
    """Return one row comparing the judge with the auditors: confusion matrix counts, agreement and Cohen's kappa."""
    judge, human = F.col("judge"), F.col("human")
    chance_agreement = rate_where(judge) * rate_where(human) + rate_where(
        ~judge
    ) * rate_where(~human)
    return (
        scored_posts.filter(is_audited())
        .select(
            (~F.col("flagged")).alias("judge"),
            (F.col("human_verdict") == 1).alias("human"),
        )
        .agg(
            F.count("*").alias("audited"),
            F.count_if(judge & human).alias("both_accept"),
            F.count_if(~judge & ~human).alias("both_reject"),
            F.count_if(judge & ~human).alias("judge_only"),
            F.count_if(~judge & human).alias("human_only"),
            rate_where(judge == human).alias("agreement"),
            F.try_divide(
                rate_where(judge == human) - chance_agreement, 1 - chance_agreement
            ).alias("kappa"),
        )
    )
