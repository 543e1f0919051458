"""Exact top-k search by summed term weights, with MaxScore-style pruning (after Turtle and Flood 1995).

A query's terms are ordered from most to least common. An item is matched on the rarest term it shares with the query,
so only that term and the more common ones, the query's *prefix*, can contribute to its score. This enables five
lossless optimisations:

- The k-th highest weight of any single term gives a lower bound (``floor``) on the k-th highest score. Prefixes and
  postings whose upper bounds fall below it are never joined: postings are bucketed into weight bands, and a prefix
  joins only the upper bands.
- A query that would still read many postings first scores its terms' highest-weighted items to tighten the bound.
- Each posting carries a Bloom filter of its item's terms, and is scored only if those terms could reach the bound.
- A prefix is searched once for all queries that share it, whether they are identical or only share "how do I".
- Among duplicate items, only the first k are candidates.

Pruning costs more than it saves in small scopes, so their postings are simply joined and summed. The same is true of
long queries, which have loose bounds and many long prefixes, so they are scored in tiles. In large scopes, queries
that would still read more than a small fraction of the items are also scored in tiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymill.functions.text import let
from quaymill.operators.common.joins import (
    fan_out_join,
    salted_join,
    with_shuffle_hint,
    skew_safe_join,
)
from quaymill.operators.common.ordered import top_k
from quaymill.operators.faq.term_tiles import best_in_tiles
from quaymill.operators.faq.tiles import rank_hits
from quaymill.sources.workspace import materialized

# Allows for rounding error in tied scores.
SCORE_TOLERANCE = 1e-8
BANDS_PER_DOUBLING = 4
LOWEST_BAND_UPPER_BOUND = 0.5
BLOOM_FILTER_WORDS = 4
FEW_ITEMS = 1024
SHORT_QUERY_MAX_TERMS = 10
# A prefix is expensive if its term has more than this many postings per query sharing the prefix.
COSTLY_POSTINGS = 64
MANY_ITEMS = 4096
# A tile scores about this many items in the time it takes to join and score one posting.
ITEMS_PER_POSTING = 4096


def find_top_matches(
    query_terms: DataFrame,
    items: DataFrame,
    query_id: str,
    item_ids: Sequence[str],
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` items within its ``scope``, with ``hit_rank`` and ``score``.

    ``query_terms`` has one row per query and ``term``, with a positive ``rarity`` (such as IDF) and an approximate
    ``postings`` count, which affects only performance. ``items`` has ``weights``, a map from terms in sorted order to
    positive numbers. The score is the sum of rarity times weight over the shared terms. Ties are broken by lowest id.
    """
    inputs = materialized(query_terms), items
    large_scopes = materialized(
        items.groupBy("scope").count().filter(F.col("count") > FEW_ITEMS)
    )
    scored = _score_all_pairs(
        *[df.join(large_scopes, "scope", "left_anti") for df in inputs],
        query_id,
        item_ids
    )
    hits = rank_hits(scored, [query_id], item_ids, k)
    if not large_scopes.isEmpty():
        terms, items = (df.join(large_scopes, "scope", "left_semi") for df in inputs)
        items = materialized(items)
        long_queries = materialized(
            terms.groupBy(query_id)
            .count()
            .filter(F.col("count") > SHORT_QUERY_MAX_TERMS)
            .select(query_id)
        )
        scored = _score_pruned_candidates(
            terms.join(long_queries, query_id, "left_anti"),
            items,
            large_scopes,
            query_id,
            item_ids,
            k,
        )
        if not long_queries.isEmpty():
            long_query_terms = terms.join(long_queries, query_id, "left_semi")
            scored = scored.unionByName(
                best_in_tiles(long_query_terms, items, query_id, item_ids, k)
            )
        hits = hits.unionByName(
            materialized(rank_hits(scored, [query_id], item_ids, k))
        )
    return hits


def _score_all_pairs(
    query_terms: DataFrame, items: DataFrame, query_id: str, item_ids: Sequence[str]
) -> DataFrame:
    """Score every query-item pair that shares a term. Terms are summed in a fixed order so that duplicate items tie."""
    postings = items.select(
        "scope", *item_ids, F.explode("weights").alias("term", "weight")
    )
    return (
        fan_out_join(query_terms, postings, ["scope", "term"])
        .repartition(query_id)
        .sortWithinPartitions(query_id, "rarity", "term")
        .groupBy(query_id, *item_ids)
        .agg(F.sum(F.col("rarity") * F.col("weight")).alias("score"))
    )


def _score_pruned_candidates(
    query_terms: DataFrame,
    items: DataFrame,
    scope_sizes: DataFrame,
    query_id: str,
    item_ids: Sequence[str],
    k: int,
) -> DataFrame:
    """Score a small candidate set for each query that is guaranteed to contain its top ``k`` items."""
    items = items.withColumn("content", _hash_key("scope", "weights"))
    items = top_k(items, ["content"], item_ids, k, "copy")
    items = materialized(
        items.select(
            "scope",
            *item_ids,
            "weights",
            _build_bloom_filter(F.map_keys("weights")).alias("bloom")
        )
    )
    postings = items.select(
        "scope", *item_ids, "bloom", F.explode("weights").alias("term", "weight")
    )
    prefixes = materialized(
        _select_candidate_prefixes(query_terms, postings, query_id, k)
    )
    expensive_queries = materialized(_find_expensive_queries(prefixes, query_id))
    is_broad = (F.col("count") > MANY_ITEMS) & (
        F.col("count") < ITEMS_PER_POSTING * F.col("load")
    )
    broad_queries = materialized(
        expensive_queries.join(scope_sizes, "scope").filter(is_broad).select(query_id)
    )
    tiled_scores = None
    if not broad_queries.isEmpty():
        tiled_scores = best_in_tiles(
            query_terms.join(with_shuffle_hint(broad_queries), query_id, "left_semi"),
            items,
            query_id,
            item_ids,
            k,
        )
        prefixes, expensive_queries = (
            materialized(df.join(with_shuffle_hint(broad_queries), query_id, "anti"))
            for df in (prefixes, expensive_queries)
        )
    if not expensive_queries.isEmpty():
        probe_scores = _score_pairs(
            _select_probe_pairs(
                expensive_queries, prefixes, postings, query_id, item_ids, k
            ),
            items,
            item_ids,
        )
        kth_scores = (
            rank_hits(probe_scores, [query_id], item_ids, k)
            .filter(F.col("hit_rank") == k)
            .select(query_id, "score")
        )
        prefixes = materialized(
            _tighten_score_bounds(prefixes.join(kth_scores, query_id, "left"))
        )

    prefix_scores = _score_pairs(_candidates(prefixes, postings), items, item_ids)
    # An item may also rank under a shorter prefix with a partial score. The maximum is its full score.
    query_scores = (
        with_shuffle_hint(prefixes)
        .join(rank_hits(prefix_scores, ["prefix_id"], item_ids, k), "prefix_id")
        .repartition(query_id)
        .groupBy(query_id, *item_ids)
        .agg(F.max("score").alias("score"))
    )
    return (
        query_scores if tiled_scores is None else query_scores.unionByName(tiled_scores)
    )


def _score_pairs(
    pairs: DataFrame, items: DataFrame, item_ids: Sequence[str]
) -> DataFrame:
    """Compute the ``score`` of each prefix-item pair."""

    def add_term_score(acc: Column, term: Column) -> Column:
        return acc + term["rarity"] * F.coalesce(
            F.col("weights")[term["term"]], F.lit(0.0)
        )

    with_weights = pairs.join(
        with_shuffle_hint(items.drop("bloom")), ["scope", *item_ids]
    )
    return with_weights.withColumn(
        "score", F.aggregate("prefix", F.lit(0.0), add_term_score)
    )


def _find_expensive_queries(prefixes: DataFrame, query_id: str) -> DataFrame:
    common_prefixes = prefixes.filter(F.col("postings") > COSTLY_POSTINGS)
    with_query_counts = skew_safe_join(
        common_prefixes,
        with_shuffle_hint(common_prefixes.groupBy("prefix_id").count()),
        ["prefix_id"],
    )
    query_costs = with_query_counts.groupBy("scope", query_id).agg(
        F.max(F.col("postings") / F.col("count")).alias("load")
    )
    return query_costs.filter(F.col("load") > COSTLY_POSTINGS)


def _select_probe_pairs(
    expensive_queries: DataFrame,
    prefixes: DataFrame,
    postings: DataFrame,
    query_id: str,
    item_ids: Sequence[str],
    k: int,
) -> DataFrame:
    """Pair each expensive query's longest prefix with the ``k`` highest-weighted items for each of its terms."""
    scoped_postings = postings.join(
        expensive_queries.select("scope").distinct(), "scope", "left_semi"
    )
    top_postings = top_k(
        scoped_postings, ["scope", "term"], [F.desc("weight"), *item_ids], k, "place"
    )
    return (
        prefixes.join(expensive_queries, query_id, "left_semi")
        .groupBy("scope", query_id)
        .agg(F.max_by("prefix", F.size("prefix")).alias("prefix"))
        .withColumn("term", F.explode("prefix.term"))
        .join(
            with_shuffle_hint(top_postings.select("scope", "term", *item_ids)),
            ["scope", "term"],
        )
        .drop("term")
        .distinct()
    )


def _tighten_score_bounds(prefixes: DataFrame) -> DataFrame:
    """Raise each lower bound to the ``score`` that k items are known to reach, and prune prefixes that fall short."""
    lower_bound = F.greatest("floor", "score")
    idf = F.element_at("prefix", -1)["rarity"]
    updated_bounds = {
        "least_weight": F.col("least_weight") + (lower_bound - F.col("floor")) / idf,
        "floor": lower_bound,
    }
    return (
        prefixes.withColumns(updated_bounds)
        .filter(F.col("best") >= F.col("least_weight"))
        .drop("score")
    )


def _hash_key(*columns: str) -> Column:
    """Build a hash key to replace nested columns, which are slow to sort and join on."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _band(weight: Column | str) -> Column:
    return F.floor(
        BANDS_PER_DOUBLING * F.log2(F.greatest(weight, F.lit(LOWEST_BAND_UPPER_BOUND)))
    )


def _bloom_bit(term: Column | str) -> Column:
    return F.pmod(F.hash(term), F.lit(64 * BLOOM_FILTER_WORDS))


def _build_bloom_filter(terms: Column) -> Column:
    def build_word(bits: Column, word_index: int) -> Column:
        word_bits = F.filter(bits, lambda bit: F.shiftright(bit, 6) == word_index)
        one = F.lit(1).cast("long")
        return F.aggregate(
            word_bits,
            one - 1,
            lambda mask, bit: mask.bitwiseOR(
                F.call_function("shiftleft", one, bit % 64)
            ),
        )

    return let(
        F.transform(terms, _bloom_bit),
        lambda bits: F.array(*[build_word(bits, i) for i in range(BLOOM_FILTER_WORDS)]),
    )


def _candidates(prefixes: DataFrame, postings: DataFrame) -> DataFrame:
    """Join each distinct prefix to the postings of its last term that could reach its queries' minimum ``floor``."""

    def add_upper_bound(acc: Column, term: Column) -> Column:
        might_contain = F.bit_get(
            F.col("bloom")[F.shiftright(term["bit"], 6)], term["bit"] % 64
        )
        weight = F.when(term["term"] == F.col("term"), F.col("weight")).otherwise(
            might_contain * term["best"]
        )
        return acc + term["rarity"] * weight

    min_bounds = [F.min(name).alias(name) for name in ("least_weight", "floor")]
    distinct_prefixes = prefixes.groupBy(
        "scope", "term", "prefix_id", "prefix", "best"
    ).agg(*min_bounds)
    prefix_bands = distinct_prefixes.withColumn(
        "band", F.explode(F.sequence(_band("least_weight"), _band("best")))
    )
    joined = salted_join(
        prefix_bands,
        postings.withColumn("band", _band("weight")),
        ["scope", "term", "band"],
    )
    return joined.filter(
        F.aggregate("prefix", F.lit(0.0), add_upper_bound)
        >= F.col("floor") - SCORE_TOLERANCE
    )


def _select_candidate_prefixes(
    query_terms: DataFrame, postings: DataFrame, query_id: str, k: int
) -> DataFrame:
    """Return prefixes that can reach their query's ``floor``, with the ``least_weight`` their last ``term`` needs."""
    term_bounds = (
        top_k(postings, ["scope", "term"], [F.desc("weight")], k, "place")
        .groupBy("scope", "term")
        .agg(
            F.max("weight").alias("best"),
            F.max(F.when(F.col("place") == k, F.col("weight"))).alias("kth"),
        )
    )
    term_window = Window.partitionBy(query_id).orderBy("rarity", "term")
    preceding_window, prefix_window, query_window = (
        term_window.rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (-1, 0, Window.unboundedFollowing)
    )
    lower_bound = F.coalesce(
        F.max(F.col("rarity") * F.col("kth")).over(query_window), F.lit(0.0)
    )
    preceding_upper_bound = F.coalesce(
        F.sum(F.col("rarity") * F.col("best")).over(preceding_window), F.lit(0.0)
    )
    term_struct = F.struct("term", "rarity", "best", _bloom_bit("term").alias("bit"))
    return (
        skew_safe_join(query_terms, with_shuffle_hint(term_bounds), ["scope", "term"])
        .withColumn(
            "least_weight",
            (lower_bound - preceding_upper_bound - SCORE_TOLERANCE) / F.col("rarity"),
        )
        .withColumns(
            {
                "prefix": F.collect_list(term_struct).over(prefix_window),
                "floor": lower_bound,
            }
        )
        .filter(F.col("best") >= F.col("least_weight"))
        .select(
            query_id,
            "scope",
            "term",
            "prefix",
            "best",
            "least_weight",
            "floor",
            "postings",
        )
        .withColumn("prefix_id", _hash_key("scope", "prefix"))
    )
