"""Top-k retrieval using champion lists, with a fallback to exact search.

A chunk has a high cosine similarity to a question if it has large weights in several of the question's dimensions. The
index therefore keeps short *champion lists*: the highest-weighted chunks for each dimension, and for each pair and
triple among any chunk's top dimensions. A question looks up the lists for its own dimensions, and only the best
candidates are rescored with the exact cosine. This suits sparse embeddings such as hashed token counts.

Each list also records the largest weight it pruned, which gives an upper bound on the score of any chunk that was not
rescored. A question whose hits do not exceed that bound falls back to ``VectorSearch``, so the settings affect cost but
not results. Organisations with few chunks always use the fallback, as their lists would repeat each chunk dozens of
times.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymill.functions.text import let
from quaymill.functions.vectors import Embedder, hashed_token_counts, norm
from quaymill.operators.common.joins import repartition_for_fan_out, with_shuffle_hint
from quaymill.operators.common.ordered import top_k
from quaymill.operators.faq.chunking import CHUNK_KEY
from quaymill.operators.faq.retrieval import TOP_K
from quaymill.operators.faq.tiles import SCORE_DECIMALS, rank_hits
from quaymill.operators.faq.vector_search import VectorSearch
from quaymill.sources.workspace import materialized

CHAMPION_LIST_KEY = ["org_id", "list"]
FEW_CHUNKS = 256


@dataclass(frozen=True)
class ChampionSettings:
    """Limits on the list length, the number of top dimensions to combine, and the number of candidates to rescore."""

    list_length: int = 10
    chunk_dimensions: int = 7
    question_dimensions: int = 10
    rescored: int = 30


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _entries(embedding: Column | str) -> Column:
    """Return the L2-normalised non-zero entries as (``size``, ``dimension``, ``value``), largest magnitude first."""

    def normalize(l2_norm: Column) -> Column:
        def to_entry(value: Column, dimension: Column) -> Column:
            normalized = value / l2_norm
            fields = [
                F.abs(normalized).alias("size"),
                dimension.alias("dimension"),
                normalized.alias("value"),
            ]
            return F.when(value != 0, F.struct(*fields))

        return F.array_compact(F.transform(embedding, to_entry))

    return F.sort_array(let(norm(embedding), normalize), asc=False)


def _assign_champion_lists(
    df: DataFrame, num_top_dimensions: int, *kept: str
) -> DataFrame:
    """Explode each vector into one row per ``list``, keyed by signed dimensions, with its magnitudes as ``sizes``."""
    combos = [
        combo
        for size in (2, 3)
        for combo in combinations(range(num_top_dimensions), size)
    ]
    combos = F.expr(f"array({', '.join(f'array{combo}' for combo in combos)})").cast(
        "array<array<int>>"
    )
    singletons = F.transform("entries", lambda entry, i: F.array(i))
    index_groups = F.concat(
        singletons,
        F.filter(combos, lambda combo: F.array_max(combo) < F.size("entries")),
    )

    def to_member(i: Column) -> Column:
        entry = F.col("entries")[i]
        signed_dimension = F.when(entry["value"] > 0, entry["dimension"]).otherwise(
            -1 - entry["dimension"]
        )
        return F.struct(signed_dimension.alias("name"), entry["size"].alias("size"))

    members = F.transform(
        index_groups, lambda group: F.sort_array(F.transform(group, to_member))
    )
    exploded = df.select(*kept, F.explode(members).alias("members"))
    return exploded.select(
        *kept, F.col("members.name").alias("list"), F.col("members.size").alias("sizes")
    )


def _limit_duplicate_embeddings(index: DataFrame, max_copies: int) -> DataFrame:
    """Keep the first ``max_copies`` chunks per organisation and embedding, with the lowest key as ``original``."""
    dedup_key = ["org_id", "embedding"]
    first_copies = top_k(
        index.select(*dedup_key, *CHUNK_KEY, "norm"),
        dedup_key,
        CHUNK_KEY,
        max_copies,
        "copy",
    ).drop("copy")
    return first_copies.withColumn(
        "original", F.min(F.struct(*CHUNK_KEY)).over(Window.partitionBy(*dedup_key))
    )


def _get_large_organisations(index: DataFrame) -> DataFrame:
    return materialized(
        index.groupBy("org_id")
        .count()
        .filter(F.col("count") > FEW_CHUNKS)
        .select("org_id")
    )


def build_champion_lists(
    index: DataFrame, settings: ChampionSettings = ChampionSettings()
) -> DataFrame:
    """Return the highest-weighted distinct chunks per organisation and ``list``. The lists are query-independent.

    ``place`` is a chunk's rank in its list. ``left_out`` is the largest weight pruned from the list, or 0 if none was.
    """
    chunks = _limit_duplicate_embeddings(
        index.join(_get_large_organisations(index), "org_id", "left_semi"), 1
    )
    chunks = repartition_for_fan_out(chunks, *CHUNK_KEY).select(
        "org_id", *CHUNK_KEY, _entries("embedding").alias("entries")
    )
    postings = _assign_champion_lists(
        chunks, settings.chunk_dimensions, "org_id", *CHUNK_KEY
    )
    ranked = top_k(
        postings,
        CHAMPION_LIST_KEY,
        [_array_sum("sizes").desc(), *CHUNK_KEY],
        settings.list_length + 1,
        "place",
    )
    is_champion = F.col("place") <= settings.list_length
    max_pruned_weight = F.max(
        F.when(is_champion, 0.0).otherwise(_array_sum("sizes"))
    ).over(Window.partitionBy(*CHAMPION_LIST_KEY))
    return ranked.withColumn("left_out", max_pruned_weight).filter(is_champion)


def search_champion_lists(
    questions: DataFrame,
    index: DataFrame,
    champions: DataFrame,
    k: int = TOP_K,
    embedder: Embedder = hashed_token_counts,
    settings: ChampionSettings = ChampionSettings(),
) -> DataFrame:
    """Return each question's top ``k`` chunks by positive cosine. ``champions`` must be built from this ``index``."""
    queries = materialized(
        questions.select(
            "question_id", "org_id", embedder(F.col("text")).alias("embedding")
        )
    )
    large_orgs = _get_large_organisations(index)
    sparse_queries = repartition_for_fan_out(
        queries.join(large_orgs, "org_id", "left_semi"), "question_id"
    )
    sparse_queries = materialized(
        sparse_queries.select(
            "question_id", "org_id", _entries("embedding").alias("entries")
        )
    )
    # Ties are broken by lowest id, so duplicates beyond the k-th can never be hits.
    chunks = materialized(
        _limit_duplicate_embeddings(index.join(large_orgs, "org_id", "left_semi"), k)
    )
    dot = _array_sum(
        F.transform(
            "entries",
            lambda entry: entry["value"] * F.get("embedding", entry["dimension"]),
        )
    )
    scored = (
        _candidates(sparse_queries, champions, settings)
        .join(
            with_shuffle_hint(sparse_queries.select("question_id", "entries")),
            "question_id",
        )
        .join(with_shuffle_hint(chunks), "original")
        .withColumn("score", dot / F.col("norm"))
    )
    hits = materialized(
        rank_hits(scored, ["question_id", "ceiling"], CHUNK_KEY, k).filter(
            F.col("score") > 0
        )
    )

    exceeds_bound = (F.col("hit_rank") == k) & (
        F.col("score") > F.col("ceiling") + 2 * 10.0**-SCORE_DECIMALS
    )
    resolved_ids = hits.filter(exceeds_bound | (F.col("ceiling") == 0)).select(
        "question_id"
    )
    scope = F.col("org_id").alias("scope")
    fallback_queries = queries.join(resolved_ids, "question_id", "left_anti").select(
        "question_id", scope, "embedding"
    )
    fallback_chunks = [
        df.select(*CHUNK_KEY, scope, "embedding")
        for df in (chunks, index.join(large_orgs, "org_id", "left_anti"))
    ]
    fallback_hits = VectorSearch("question_id", CHUNK_KEY, k).search(
        fallback_queries, fallback_chunks[0].union(fallback_chunks[1])
    )
    return (
        hits.join(resolved_ids, "question_id", "left_semi")
        .drop("ceiling")
        .unionByName(fallback_hits)
    )


def _candidates(
    asked: DataFrame, champions: DataFrame, settings: ChampionSettings
) -> DataFrame:
    """Return each question's top ``original`` candidates and ``ceiling``, an upper bound on all other chunks' scores.

    In each dimension, a chunk's weight is at most that list's ``left_out``, plus its ``excess`` if it is on the list.
    """
    partial_dot = _array_sum(F.zip_with("asked_sizes", "sizes", lambda x, y: x * y))
    is_single_dim = F.size("list") == 1
    pruned_bound = F.col("asked_sizes")[0] * F.col("left_out")
    partial_scores = (
        _assign_champion_lists(
            asked, settings.question_dimensions, "question_id", "org_id"
        )
        .withColumnRenamed("sizes", "asked_sizes")
        .join(with_shuffle_hint(champions), CHAMPION_LIST_KEY)
        .groupBy("question_id", *CHUNK_KEY)
        .agg(
            F.max(partial_dot).alias("promise"),
            F.sum(
                F.when(is_single_dim, partial_dot - pruned_bound).otherwise(0.0)
            ).alias("excess"),
            F.sum(
                F.when(is_single_dim & (F.col("place") == 1), pruned_bound).otherwise(
                    0.0
                )
            ).alias("unlisted"),
        )
    )
    question_window = Window.partitionBy("question_id")
    is_selected = (
        F.row_number().over(question_window.orderBy(F.desc("promise"), *CHUNK_KEY))
        <= settings.rescored
    )
    unselected_excess = F.when(F.col("chosen"), 0.0).otherwise(F.col("excess"))
    return (
        partial_scores.withColumn("chosen", is_selected)
        .withColumn(
            "ceiling",
            F.sum("unlisted").over(question_window)
            + F.max(unselected_excess).over(question_window),
        )
        .filter("chosen")
        .select("question_id", "ceiling", F.struct(*CHUNK_KEY).alias("original"))
    )
