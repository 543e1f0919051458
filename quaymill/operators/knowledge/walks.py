"""Rank chunks for a question using personalised PageRank over the knowledge graph.

A random walk follows edges in proportion to their weight and may teleport back to its seed at each step. An entity's
``relevance`` is its stationary probability. It is computed with the push algorithm: each seed starts with a *residual*
of probability mass, and each push passes most of the pushed mass to the entity's neighbours (Andersen et al. 2006).

Whatever amounts are pushed, the remaining residuals bound the error of every estimate, which allows two optimisations.
Negligible amounts are not pushed, so a walk touches only the relevant part of a large graph. Pushes also use momentum
(Frankel 1950), which takes under a third of the steps of plain iteration.

The DataFrame implementation needs one row per seed and reached entity at every step, so it is only used for graphs too
large for a single task. Smaller graphs are processed in memory by ``walk_blocks``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.operators.common.joins import (
    salted_join,
    with_shuffle_hint,
    skew_safe_join,
)
from quaymill.operators.common.ordered import top_k
from quaymill.operators.faq.chunking import CHUNK_KEY
from quaymill.operators.faq.tiles import rank_hits
from quaymill.operators.knowledge.graph import symmetrise_edges
from quaymill.operators.knowledge.walk_blocks import SEED_SET_KEY, rank_chunks_in_blocks
from quaymill.sources.workspace import materialized

ENTITY_KEY = ["org_id", "entity"]
SELF_LOOP = -1
STEPS_PER_CHECKPOINT = 6
# Minimum amount to push, as a fraction of the tolerance.
PUSH_THRESHOLD = 0.02
# Momentum can make the last residuals oscillate, so it is disabled after this many steps within a call.
MAX_MOMENTUM_STEPS = 90
# Allows for rounding error in tied scores.
SCORE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class PageRankSettings:
    """The teleport probability (``jump``), relative score ``error`` and number of links per shard of a hub entity.

    Graphs with more than ``task_rows`` links and chunk mentions combined are never processed in a single task.
    """

    jump: float = 0.15
    error: float = 5e-5
    shard_links: int = 1024
    task_rows: int = 2_000_000


class Walks:
    """Personalised PageRank state for each distinct ``seed`` of an organisation. Seeds without edges are dropped."""

    def __init__(
        self,
        edges: DataFrame,
        seeds: DataFrame,
        settings: PageRankSettings = PageRankSettings(),
    ):
        self._jump = settings.jump
        links = symmetrise_edges(edges, "weight")
        num_shards = F.ceil(F.count("*") / settings.shard_links).alias("shards")
        self.entities = materialized(
            links.groupBy(*ENTITY_KEY).agg(
                F.sum("weight").alias("strength"), num_shards
            )
        )

        transition_prob = (
            (1 - settings.jump) * F.col("weight") / F.col("strength")
        ).alias("passing")
        shard = F.pmod(F.xxhash64("neighbour"), "shards").alias("shard")
        out_links = links.join(self.entities, ENTITY_KEY).select(
            *ENTITY_KEY, shard, "neighbour", transition_prob
        )
        # Self-loops carry each state row through the join, so a step reads the previous state only once.
        self_loops = self.entities.select(
            *ENTITY_KEY, F.lit(SELF_LOOP), "entity", F.lit(-1.0)
        )
        targets = self.entities.toDF("org_id", "neighbour", "strength", "shards")
        self._links = materialized(
            out_links.union(self_loops).join(targets, ["org_id", "neighbour"])
        )

        seed_entities = (
            seeds.select("org_id", "seed", F.col("seed").alias("entity"))
            .distinct()
            .join(self.entities, ENTITY_KEY)
        )
        self._state = seed_entities.withColumns(
            {
                "spent": F.lit(0.0),
                "residual": F.lit(settings.jump),
                "pushed": F.lit(0.0),
            }
        )
        self.error_per_strength = math.inf

    def relevance(self) -> DataFrame:
        """Return the estimated relevance for each ``seed`` and reached ``entity``.

        For any entity, reached or not, the error is at most its ``strength`` times ``error_per_strength``.
        """
        estimate = (F.col("spent") + F.col("residual")).alias("relevance")
        return self._state.select("org_id", "seed", "entity", estimate)

    def refine(self, error_per_strength: float) -> "Walks":
        """Push until the residuals guarantee the given error bound, materializing the state every few steps."""
        tolerance = error_per_strength * self._jump
        steps = 0
        optimal_momentum = 2 / (1 + math.sqrt(1 - (1 - self._jump) ** 2)) - 1
        while self.error_per_strength > error_per_strength:
            for _ in range(STEPS_PER_CHECKPOINT):
                self._state = self._step(
                    optimal_momentum if steps < MAX_MOMENTUM_STEPS else 0.0,
                    PUSH_THRESHOLD * tolerance,
                )
                steps += 1
            self._state = materialized(self._state)
            max_residual_per_strength = self._state.agg(
                F.max(F.abs("residual") / F.col("strength"))
            ).first()[0]
            self.error_per_strength = (max_residual_per_strength or 0) / self._jump
        return self

    def _step(self, momentum: float, threshold: float) -> DataFrame:
        amount = (1 + momentum) * F.col("residual") + momentum * F.col("pushed")
        should_push = F.abs(amount) >= threshold * F.col("strength")
        is_self_loop = F.col("shard") == SELF_LOOP
        shards = F.sequence(
            F.lit(SELF_LOOP),
            F.when(should_push, F.col("shards") - 1).otherwise(SELF_LOOP),
        )
        pushed = F.when(should_push, amount).otherwise(0.0).alias("pushed")
        carried_over = {
            name: F.when(is_self_loop, F.col(name)).otherwise(0.0)
            for name in ("spent", "residual", "pushed")
        }
        return (
            self._state.select(
                *ENTITY_KEY,
                "seed",
                "spent",
                "residual",
                pushed,
                F.explode(shards).alias("shard"),
            )
            .join(self._links, [*ENTITY_KEY, "shard"])
            .groupBy(
                "org_id",
                "seed",
                F.col("neighbour").alias("entity"),
                "strength",
                "shards",
            )
            .agg(
                F.sum(carried_over["spent"] + carried_over["pushed"]).alias("spent"),
                F.sum(
                    carried_over["residual"] + F.col("pushed") * F.col("passing")
                ).alias("residual"),
                F.sum(carried_over["pushed"]).alias("pushed"),
            )
        )


def search_by_pagerank(
    asked: DataFrame,
    chunk_entities: DataFrame,
    edges: DataFrame,
    k: int = 5,
    settings: PageRankSettings = PageRankSettings(),
) -> DataFrame:
    """Return each question's top ``k`` chunks by summed entity relevance, with ``hit_rank`` and ``score``.

    ``asked`` and ``chunk_entities`` hold the entities mentioned by questions and chunks. A question's walk teleports
    uniformly to those of its entities that have an edge; without any it gets no hits. Chunks are ranked once per seed
    set. Iteration continues until every returned score is guaranteed to be within ``settings.error``.
    """
    asked = materialized(asked.select("question_id", *ENTITY_KEY).distinct())
    links = symmetrise_edges(edges, "weight")
    vertices = materialized(
        links.groupBy(*ENTITY_KEY).agg(
            F.sum("weight").alias("strength"), F.count("*").alias("rows")
        )
    )
    sorted_entities = F.sort_array(F.collect_set("entity"))
    questions = asked.join(with_shuffle_hint(vertices), ENTITY_KEY).groupBy(
        "question_id", "org_id"
    )
    questions = materialized(questions.agg(sorted_entities.alias("seeds")))
    chunks = (
        chunk_entities.select(*CHUNK_KEY, *ENTITY_KEY)
        .distinct()
        .join(with_shuffle_hint(vertices), ENTITY_KEY)
        .groupBy("org_id", *CHUNK_KEY)
    )
    chunks = chunks.agg(
        sorted_entities.alias("entities"), F.sum("strength").alias("strength")
    )
    # Chunks with the same entities tie, so only the first k of them can be hits.
    chunks = materialized(
        top_k(chunks, ["org_id", "entities"], CHUNK_KEY, k, "copy").drop("copy")
    )

    row_counts = vertices.select("org_id", "rows").union(
        chunks.select("org_id", F.size("entities"))
    )
    large_orgs = (
        row_counts.groupBy("org_id")
        .agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows") > settings.task_rows)
    )
    large_orgs, topics = (
        materialized(large_orgs.select("org_id")),
        questions.select(*SEED_SET_KEY).distinct(),
    )
    small_org_topics = topics.join(large_orgs, "org_id", "left_anti")
    hits = rank_chunks_in_blocks(
        small_org_topics, links, chunks, k, settings.jump, settings.error
    )
    if not large_orgs.isEmpty():
        large_org_inputs = [
            df.join(large_orgs, "org_id", "left_semi") for df in (topics, edges, chunks)
        ]
        hits = hits.unionByName(_rank_chunks_with_joins(*large_org_inputs, k, settings))
    return questions.join(with_shuffle_hint(hits), SEED_SET_KEY).select(
        "question_id", "hit_rank", *CHUNK_KEY, "score"
    )


def _rank_chunks_with_joins(
    topics: DataFrame,
    edges: DataFrame,
    chunks: DataFrame,
    k: int,
    settings: PageRankSettings,
) -> DataFrame:
    """Return the top chunks per seed set using one distributed walk per seed. Works for graphs of any size."""
    walks = Walks(edges, topics.withColumn("seed", F.explode("seeds")), settings)
    target_error = settings.error * 1e-4
    while True:
        hits = materialized(
            _select_top_chunks(topics, walks.refine(target_error), chunks, k)
        )
        min_score_per_strength = hits.agg(
            F.min(F.abs("score") / F.col("strength"))
        ).first()[0]
        if (
            min_score_per_strength is None
            or walks.error_per_strength <= settings.error * min_score_per_strength
        ):
            return hits.drop("strength")
        target_error = (settings.error * min_score_per_strength or target_error) / 2


def _select_top_chunks(
    topics: DataFrame, walks: Walks, chunks: DataFrame, k: int
) -> DataFrame:
    """Return the top chunks per seed set without scoring every chunk in the organisation.

    The first ``k`` chunks of the most relevant entities give a lower bound on the k-th score. To reach it, a chunk with
    ``n`` entities needs one whose relevance is at least 1/n of that bound, so all other chunks are pruned.
    """
    seed_relevance = salted_join(
        topics.withColumn("seed", F.explode("seeds")),
        walks.relevance(),
        ["org_id", "seed"],
    )
    mean_relevance = F.sum(F.col("relevance") / F.size("seeds")).alias("relevance")
    relevance = materialized(
        seed_relevance.groupBy(*SEED_SET_KEY, "entity").agg(mean_relevance)
    )
    postings = chunks.withColumn("entity", F.explode("entities"))

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        chunk_entities = (
            candidates.select(*SEED_SET_KEY, *CHUNK_KEY, "entities")
            .distinct()
            .withColumn("entity", F.explode("entities"))
        )
        grouped = chunk_entities.join(relevance, [*SEED_SET_KEY, "entity"]).groupBy(
            *SEED_SET_KEY, *CHUNK_KEY
        )
        return rank_hits(
            grouped.agg(F.sum("relevance").alias("score")), SEED_SET_KEY, CHUNK_KEY, k
        )

    top_entities = top_k(
        relevance, SEED_SET_KEY, [F.desc("relevance"), "entity"], 2 * k, "place"
    )
    initial_hits = rank_candidates(
        top_entities.join(top_k(postings, ENTITY_KEY, CHUNK_KEY, k, "copy"), ENTITY_KEY)
    )
    lower_bounds = initial_hits.filter(F.col("hit_rank") == k).select(
        *SEED_SET_KEY, (F.col("score") - SCORE_TOLERANCE).alias("floor")
    )
    max_entity_counts = postings.groupBy(*ENTITY_KEY).agg(
        F.max(F.size("entities")).alias("widest")
    )
    candidate_entities = skew_safe_join(
        relevance.join(lower_bounds, SEED_SET_KEY, "left").fillna({"floor": -1.0}),
        max_entity_counts,
        ENTITY_KEY,
    )
    candidate_entities = materialized(
        candidate_entities.filter(
            F.col("relevance") * F.col("widest") >= F.col("floor")
        )
    )
    candidates = salted_join(candidate_entities, postings, ENTITY_KEY).filter(
        F.col("relevance") * F.size("entities") >= F.col("floor")
    )
    return rank_candidates(candidates).join(
        chunks.select(*CHUNK_KEY, "strength"), list(CHUNK_KEY)
    )
