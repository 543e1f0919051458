"""Measuring how much of each document comes from a benchmark, and removing those with too much of it.

A *window* is a run of consecutive words of a benchmark item; a shorter item is one window, and an item without words
has none. A word of a document is *hit* if it lies inside an occurrence of any window. Built-in functions only.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymill.functions.text import let
from quaymill.llm.common.frames import (
    keeps_only_result,
    apply_document_results,
    row_key,
    stored,
)
from quaymill.llm.common.words import word_count, extract_words
from quaymill.llm.contamination.phrase_index import PhraseIndex


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if one word in ``one_in`` or more is hit. A ``slop`` lets words lie out of place."""

    window_words: int = 13
    one_in: int = 20
    slop: int = 0

    def is_met(self, n_hit: Column, n_words: Column) -> Column:
        """The verdict on a document."""
        return (n_hit > 0) & (self.one_in * n_hit >= n_words)


def extract_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct window of each item's ``text`` as a ``phrase``, with the ``item_id``."""

    def windows(item: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(item) - window_words + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(item, start, window_words))

    return benchmark.select(
        "item_id", F.explode(let(extract_words("text"), windows)).alias("phrase")
    ).distinct()


@keeps_only_result
def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_path: str | None = None,
) -> DataFrame:
    """A row for each distinct document in which a window occurs. ``index_path`` names a ``PhraseIndex`` to reuse.

    It has the document's ``key``, the number ``n_hit`` of its words that are hit, those words as ``passages`` with a
    ``start`` and an exclusive ``end``, and the sorted ``item_ids`` whose windows occur. An item with a null id hits
    words but is not listed.
    """
    index = (
        PhraseIndex.open(docs, index_path) if index_path else PhraseIndex.build(docs)
    )
    windows = stored(extract_item_windows(benchmark, rule.window_words))
    matches = stored(index.search(windows, rule.slop))
    items = (
        matches.select("key", "phrase")
        .distinct()
        .join(windows, "phrase")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return _merge_overlapping_matches(matches).join(items, "key")


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge the occurrences that overlap or touch. The length of a document bounds its number of distinct starts."""
    in_order = Window.partitionBy("key").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("begins", F.coalesce(F.col("start") > reached, F.lit(True)))
        .withColumn("passage", F.count_if("begins").over(in_order))
        .groupBy("key", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"),
        )
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_path: str | None = None,
) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, the columns of ``benchmark_overlaps`` and whether it is ``contaminated``.

    A null or empty text has no words and is clean, as is every text if the benchmark is empty. Repeated rows get equal
    results, and repeated items count once.
    """
    overlaps = benchmark_overlaps(docs, benchmark, rule, index_path)
    return (
        docs.select(row_key(), word_count("text").alias("n_words"))
        .join(overlaps, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            *[
                F.coalesce(name, F.array()).alias(name)
                for name in ("passages", "item_ids")
            ],
        )
        .withColumn("contaminated", rule.is_met(F.col("n_hit"), F.col("n_words")))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_path: str | None = None,
) -> DataFrame:
    """The rows that ``measure_contamination`` finds clean, with all their columns."""
    hits = benchmark_overlaps(docs, benchmark, rule, index_path).select("key", "n_hit")
    contaminated = rule.is_met(F.coalesce("n_hit", F.lit(0)), word_count("row.text"))
    return apply_document_results(docs, hits, lambda rows: rows.filter(~contaminated))
