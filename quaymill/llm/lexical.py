"""Rank a corpus against a set of query items, such as benchmark questions, with full scans instead of an index.

The items' terms are compiled into one Aho-Corasick automaton. Each term is padded with a separator on both sides, so
it matches only whole words, and each match maps to the items that contain the term. The first pass computes document
frequencies. The second computes each document's term frequencies, scores it against the matching items, and keeps the
top k per task. No text or posting list is ever shuffled or stored.

Scores are BM25 (Robertson and Zaragoza 2009) in 64-bit integers, so summation order cannot affect the ranking.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quaymill.llm.common.batches import (
    flatten_strings,
    cache_per_worker,
    iter_run_bounds,
    split_batches,
)
from quaymill.llm.common.frames import keeps_only_result, stored
from quaymill.llm.common.words import normalize_bytes, extract_words
from quaymill.operators.common.ordered import RangePartitionedScan, top_k

BATCH_BYTES = 2**20
BLOCK_BYTES = 2**21
SCORES_AT_ONCE = 2**19
MERGED_TASKS = 1024
SEPARATOR = ord(" ")

# Sentinel term ids under which the first pass reports the total document and term counts.
ALL_DOCUMENTS, ALL_TERMS = -2, -1


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation ``k1`` in tenths and length normalization ``b`` in hundredths."""

    k1_tenths: int = 8
    b_hundredths: int = 75

    def weights(self, doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        """Return the inverse document frequency, in thousandths, for each of ``doc_freqs``."""
        ratios = (
            (2 * n_documents + 2) / (2 * doc_freq + 1)
            for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def dampings(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length norm: the term frequency, in thousandths, that earns half a term's weight."""
        scaled_lengths = [
            self.b_hundredths * length * n_documents // n_terms
            for length in doc_lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_hundredths + np.array(scaled_lengths, np.int64)
        )


class TermCounts(NamedTuple):
    """Text ``lengths`` in words, and sparse term frequencies: non-zero ``counts`` per text and term, sorted by text."""

    lengths: np.ndarray
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class ItemAutomaton:
    """Matches the terms of a block of items in texts, and maps each term to its items and its frequency in each."""

    def __init__(self, items: pa.Table):
        self.item_ids = items["item_id"].combine_chunks()
        term_lists = items["terms"].combine_chunks()
        terms = term_lists.flatten().dictionary_encode()
        self.n_items = len(items)
        self.n_terms = len(terms.dictionary)

        pairs = (
            terms.indices.to_numpy().astype(np.int64) * self.n_items
            + term_lists.value_parent_indices().to_numpy()
        )
        pairs, self._repeats = np.unique(pairs, return_counts=True)
        self._items = pairs % self.n_items
        self._first_output = np.searchsorted(
            pairs // self.n_items, np.arange(self.n_terms + 1)
        )
        self.n_outputs = np.diff(self._first_output)

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(terms.dictionary.cast(pa.binary()).to_pylist()):
            self._automaton.add_word(f" {term.decode('latin-1')} ", term_id)
        self._automaton.make_automaton()

    def count(self, texts: pa.Array) -> TermCounts:
        """Count the terms of all texts in a single pass, padding each text with separators."""
        data, offsets = flatten_strings(texts)
        padded = normalize_bytes(np.insert(data, offsets, SEPARATOR).tobytes())
        boundaries = offsets + np.arange(len(offsets))
        in_word = np.frombuffer(padded, np.uint8) != SEPARATOR
        lengths = np.diff(
            np.searchsorted(np.flatnonzero(in_word[1:] & ~in_word[:-1]), boundaries)
        )

        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(padded.decode("latin-1"))),
            np.int64,
        )
        text_indices = np.searchsorted(boundaries, matches[::2]) - 1
        pairs, counts = np.unique(
            text_indices * self.n_terms + matches[1::2], return_counts=True
        )
        return TermCounts(lengths, *np.divmod(pairs, self.n_terms), counts)

    def scores(
        self, texts: np.ndarray, terms: np.ndarray, term_scores: np.ndarray
    ) -> np.ndarray:
        """Return a text-by-item matrix, from text 0, of summed ``term_scores`` weighted by query term frequency."""
        fan_out = self.n_outputs[terms]
        outputs = np.repeat(
            self._first_output[terms] - (np.cumsum(fan_out) - fan_out), fan_out
        )
        outputs += np.arange(len(outputs))
        sums = np.zeros((texts[-1] + 1) * self.n_items, np.int64)
        flat_indices = np.repeat(texts * self.n_items, fan_out) + self._items[outputs]
        np.add.at(
            sums, flat_indices, np.repeat(term_scores, fan_out) * self._repeats[outputs]
        )
        return sums.reshape(-1, self.n_items)


class TopKAccumulator:
    """Tracks the top ``k`` documents per item within one task."""

    def __init__(self, n_items: int, k: int):
        self._k = k
        self._floors = np.ones(n_items, np.int64)
        self.rows = pa.schema(
            dict.fromkeys(["item", "doc_id", "score"], pa.int64())
        ).empty_table()

    def offer(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        """Merge candidate documents, one per row of ``scores``, into the top ``k``."""
        doc_indices, items = np.nonzero(scores >= self._floors)
        if not len(doc_indices):
            return
        candidates = pa.table(
            [items, doc_ids.take(doc_indices), scores[doc_indices, items]],
            schema=self.rows.schema,
        )
        order = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        rows = pa.concat_tables([self.rows, candidates]).sort_by(order)
        items = rows["item"].to_numpy()
        ranks = np.arange(len(items)) - np.searchsorted(items, items)
        is_kth = ranks == self._k - 1
        self._floors[items[is_kth]] = rows["score"].to_numpy()[is_kth]
        self.rows = rows.filter(ranks < self._k)


@keeps_only_result
def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    formula: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive ``score``, as ``item_id``, 1-based ``rank``, ``doc_id``.

    ``items`` has ``item_id`` and ``text`` columns. Items are processed in blocks of at most ``block_bytes`` of terms
    plus one item, which bounds the broadcast size. Each block costs two linear-time scans of ``docs``.

    Ties are broken by ascending ``doc_id``, nulls last. ``docs`` is not deduplicated, so a duplicate row is counted and
    ranked twice. Null and empty texts have no terms: such documents are ignored, and such items produce no rows.
    Duplicate item rows count once, and different texts with the same ``item_id``, including null, are merged into one
    item. If either input is empty, the result is empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = (
        StructType([items.schema["item_id"]])
        .add("doc_id", LongType())
        .add("score", LongType())
        .toNullable()
    )
    block_hits = [
        stored(_search_block(texts, block, k, formula, schema))
        for block in _iter_item_blocks(items, block_bytes)
    ]
    hits = (
        reduce(DataFrame.union, block_hits)
        if block_hits
        else docs.sparkSession.createDataFrame([], schema)
    )

    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Merge in two stages so that no single task receives the top k of what could be a million tasks.
    bucketed = hits.withColumn("merge", F.floor(F.spark_partition_id() / MERGED_TASKS))
    ranked = top_k(
        top_k(bucketed, ["item_id", "merge"], order, k, "rank"),
        ["item_id"],
        order,
        k,
        "rank",
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield size-bounded blocks of ``item_id`` and ``terms``, skipping items with no terms."""
    terms = F.flatten(F.collect_list(extract_words("text"))).alias("terms")
    tokenized = (
        items.select("item_id", "text")
        .distinct()
        .groupBy("item_id")
        .agg(terms)
        .filter(F.size("terms") > 0)
    )
    item_bytes = F.octet_length(F.array_join("terms", " ")) + 1
    scan = RangePartitionedScan(stored(tokenized), "item_id")
    total_bytes = scan.add_running_totals(end=item_bytes)["end"]
    for block in range(math.ceil(total_bytes / block_bytes)):
        block_items = scan.rows.filter(
            F.floor((F.col("end") - item_bytes) / block_bytes) == block
        )
        if len(table := block_items.select("item_id", "terms").toArrow()):
            yield table


def _compute_corpus_stats(
    texts: DataFrame, get_automaton: Callable[[], ItemAutomaton]
) -> dict[int, int]:
    """Return the document frequency of each matched term, plus the ``ALL_DOCUMENTS`` and ``ALL_TERMS`` totals."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = get_automaton()
        doc_freqs = np.zeros(automaton.n_terms, np.int64)
        totals = np.zeros(2, np.int64)
        for batch in split_batches(batches, BATCH_BYTES):
            term_counts = automaton.count(batch["text"])
            np.add.at(doc_freqs, term_counts.terms, 1)
            totals += [np.count_nonzero(term_counts.lengths), term_counts.lengths.sum()]
        seen = np.flatnonzero(doc_freqs)
        term_ids = np.append(seen, [ALL_DOCUMENTS, ALL_TERMS])
        counts = np.append(doc_freqs[seen], totals)
        yield pa.record_batch({"term": term_ids, "count": counts})

    counts = texts.select("text").mapInArrow(count_batches, "term long, count long")
    return dict(
        stored(counts.groupBy("term").agg(F.sum("count").alias("count"))).collect()
    )


def _search_block(
    texts: DataFrame, items: pa.Table, k: int, formula: Bm25, schema: StructType
) -> DataFrame:
    """Return each task's top ``k`` documents for every item in one block."""
    spark = texts.sparkSession
    get_automaton = cache_per_worker(spark, partial(ItemAutomaton, items))
    doc_freqs = _compute_corpus_stats(texts, get_automaton)
    n_documents = doc_freqs.pop(ALL_DOCUMENTS, 0)
    n_terms = doc_freqs.pop(ALL_TERMS, 0)
    if not doc_freqs:
        return spark.createDataFrame([], schema)
    idf = np.zeros(max(doc_freqs) + 1, np.int64)
    idf[list(doc_freqs)] = formula.weights(
        np.array(list(doc_freqs.values())), n_documents
    )
    idf = spark.sparkContext.broadcast(idf)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = get_automaton()
        top_docs = TopKAccumulator(automaton.n_items, k)
        for batch in split_batches(batches, BATCH_BYTES):
            lengths, doc_indices, terms, term_freqs = automaton.count(batch["text"])
            length_norms = formula.dampings(lengths, n_documents, n_terms)
            term_scores = idf.value[terms] * (
                10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
            )
            costs = (
                np.bincount(doc_indices, automaton.n_outputs[terms], len(batch))
                + automaton.n_items
            )
            for start, stop in iter_run_bounds(
                np.diff((np.cumsum(costs) - costs) // SCORES_AT_ONCE, prepend=-1) > 0
            ):
                chunk = slice(*np.searchsorted(doc_indices, [start, stop]))
                if chunk.start < chunk.stop:
                    top_docs.offer(
                        automaton.scores(
                            doc_indices[chunk] - start, terms[chunk], term_scores[chunk]
                        ),
                        batch["doc_id"][start:],
                    )
        yield from top_docs.rows.set_column(
            0, "item_id", automaton.item_ids.take(top_docs.rows["item"])
        ).to_batches()

    return texts.mapInArrow(score_batches, schema)
