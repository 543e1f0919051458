"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples 1 / threshold signature positions on average and
partitions its sets by the token at each position. A pair at the threshold is therefore expected to share one path at
any depth, while less similar pairs are separated. Small buckets are compared by brute force. Large, dense buckets,
whose sets are mostly similar to each other, are also passed on for exhaustive comparison, because splitting would only
replicate them. Runs are repeated until a pair at the threshold is found with the target probability, even if it was in
the most deeply split bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.llm.common.batches import flatten_strings, flatten_lists
from quaymill.llm.common.components import label_components
from quaymill.llm.common.frames import keeps_only_result, stored
from quaymill.llm.similarity.sketches import SIGNATURE_TOKENS, TOKEN_TYPE
from quaymill.operators.common.joins import with_shuffle_hint, skew_safe_join

# A set's paths depend only on its own tokens, so several splits can be applied between shuffles.
SPLITS_PER_SHUFFLE = 4
EXPECTED_DEPTH = 3 * SPLITS_PER_SHUFFLE
COMPARED_SCHEMA = "path long, size long, agreement double, links array<struct<node: long, other: long>>"


@dataclass(frozen=True)
class ChosenPathSearch:
    """Finds pairs with a similarity of at least ``threshold``, each with a probability of at least ``recall``."""

    threshold: float = 0.8
    recall: float = 0.99
    small_bucket: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.small_bucket >= 2
        ):
            raise ValueError(
                "Need a threshold from 0.5 to 1, a recall between 0 and 1, and buckets of two or more"
            )

    @keeps_only_result
    def candidate_links(self, sets: DataFrame) -> DataFrame:
        """Return (``node``, ``other``) links that connect all candidate pairs.

        ``sets`` must be materialized and have a ``signature`` column. A bucket emits one or two links per set rather
        than one per pair.
        """
        sets = sets.select("node", "signature")
        links, runs, miss_probs = [], range(0), np.ones(SIGNATURE_TOKENS + 1)
        depth = EXPECTED_DEPTH
        while self._recall(miss_probs) < self.recall:
            extra_runs = next(
                n
                for n in count(1)
                if self._recall(miss_probs * self._missed_by_run(depth) ** n)
                >= self.recall
            )
            runs = range(runs.stop, runs.stop + extra_runs)
            new_links, depth = self._run(sets, runs)
            links += new_links
            miss_probs *= self._missed_by_run(depth) ** extra_runs
        return (
            reduce(DataFrame.unionByName, links)
            .filter(F.col("node") != F.col("other"))
            .distinct()
        )

    def _run(self, sets: DataFrame, runs: range) -> tuple[list[DataFrame], int]:
        """Execute several runs in parallel and return their links and the maximum depth reached."""
        roots = F.array(*[F.xxhash64(F.lit(self.seed), F.lit(run)) for run in runs])
        frontier = sets.withColumn("path", F.explode(roots))
        links = []
        depth = 0
        is_large = F.col("size") > self.small_bucket
        is_dense = F.col("agreement") >= self._least_agreement()
        while True:
            depth += SPLITS_PER_SHUFFLE
            members = stored(_filter_shared_buckets(self._split(frontier)))
            compared = stored(self._compare(members, sets))
            links.append(compared.select(F.inline("links")))
            large_buckets = compared.filter(is_large).select("path", "agreement")
            large_members = members.filter(is_large).join(
                with_shuffle_hint(large_buckets), "path"
            )
            links.append(
                large_members.filter(is_dense).select(
                    "node", F.col("first").alias("other")
                )
            )
            if large_buckets.filter(~is_dense).isEmpty():
                return links, depth
            frontier = stored(
                large_members.filter(~is_dense)
                .select("path", "node")
                .join(with_shuffle_hint(sets), "node")
            )

    def _split(self, frontier: DataFrame) -> DataFrame:
        token_bytes = TOKEN_TYPE.itemsize
        n_branches = F.floor(1 / self.threshold + F.pmod("path", F.lit(2**20)) / 2**20)
        token = F.substring(
            "signature",
            F.pmod("branch", F.lit(SIGNATURE_TOKENS)).cast("int") * token_bytes + 1,
            token_bytes,
        )
        for _ in range(SPLITS_PER_SHUFFLE):
            frontier = (
                frontier.withColumn(
                    "branch", F.explode(F.sequence(F.lit(1), n_branches))
                )
                .withColumn("branch", F.xxhash64("path", "branch"))
                .select("node", "signature", F.xxhash64("branch", token).alias("path"))
            )
        return frontier.select("path", "node")

    def _compare(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Compare signatures pairwise per bucket. Large buckets are sampled, but no members leave the search."""
        min_agreement = self._least_agreement()

        def compare_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                agreements, links = _compare_all_pairs(batch["sets"], min_agreement)
                yield batch.drop_columns("sets").append_column(
                    "agreement", agreements
                ).append_column("links", links)

        sample_modulus = F.ceil(F.col("size") / self.small_bucket)
        is_sampled = F.pmod(F.xxhash64("path", "node"), sample_modulus) == 0
        return (
            members.filter(
                is_sampled
                | (F.col("node") == F.col("first"))
                | (F.col("node") == F.col("last"))
            )
            .join(with_shuffle_hint(sets), "node")
            .groupBy("path", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("node", "signature"))).alias(
                    "sets"
                )
            )
            .mapInArrow(compare_buckets, COMPARED_SCHEMA)
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature tokens for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _least_agreement(self) -> int:
        """Return the minimum matching tokens for a candidate pair, using at most 1% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 100)
        )

    def _missed_by_run(self, depth: int) -> np.ndarray:
        """Return, for each matching-token count, the probability that a pair shares no path at ``depth`` in one run."""
        match_rates = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        n_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        miss_probs = np.zeros_like(match_rates)
        for _ in range(depth):
            branch_miss_probs = 1 - match_rates * (1 - miss_probs)
            miss_probs = branch_miss_probs**n_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_probs
            )
        return miss_probs

    def _recall(self, miss_probs: np.ndarray) -> float:
        return float(
            (self._agreement_odds() * (1 - miss_probs))[self._least_agreement() :].sum()
        )


def _filter_shared_buckets(paths: DataFrame) -> DataFrame:
    """Keep rows in buckets with multiple sets, adding the bucket's ``size`` and its ``first`` and ``last`` node."""
    aggregates = [
        F.count("*").alias("size"),
        F.min("node").alias("first"),
        F.max("node").alias("last"),
    ]
    return skew_safe_join(
        with_shuffle_hint(paths),
        paths.groupBy("path").agg(*aggregates).filter(F.col("size") > 1),
        ["path"],
    )


def _compare_all_pairs(
    buckets: pa.Array, min_agreement: int
) -> tuple[pa.Array, pa.Array]:
    """Return each bucket's mean pairwise agreement and a link from each set to the first in its connected component."""
    sets, offsets = flatten_lists(buckets)
    nodes = sets.field("node").to_numpy()
    signatures = (
        flatten_strings(sets.field("signature"))[0]
        .view(TOKEN_TYPE)
        .reshape(-1, SIGNATURE_TOKENS)
    )
    mean_agreements = []
    representatives = np.empty_like(nodes)
    for start, end in pairwise(offsets.tolist()):
        bucket_signatures = signatures[start:end]
        size = end - start
        agreements = (bucket_signatures[:, None] == bucket_signatures).sum(axis=2)
        mean_agreements.append(
            (agreements.sum() - size * SIGNATURE_TOKENS) / (size * (size - 1))
        )
        representatives[start:end] = nodes[start:end][
            label_components(agreements >= min_agreement)
        ]
    links = pa.StructArray.from_arrays([nodes, representatives], ["node", "other"])
    return pa.array(mean_agreements, pa.float64()), pa.ListArray.from_arrays(
        offsets, links
    )
