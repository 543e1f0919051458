"""Detect near-duplicate posts by the Jaccard similarity of their five-word shingles.

Exact duplicates are first collapsed to the lowest ``post_id``, so a text copied a million times is compared once. The
remaining *originals* are assigned to buckets that similar posts are guaranteed, or likely, to share, and only posts
connected by a bucket are compared. Shingles are compared as 64-bit hashes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions import text
from quaymill.operators.common.joins import (
    fan_out_join,
    salted_join,
    get_shuffle_partitions,
    with_shuffle_hint,
    skew_safe_join,
)
from quaymill.operators.content.set_similarity import (
    minhash_bands,
    find_similar_pairs_in_tiles,
)
from quaymill.sources.workspace import checkpoint_reliably, materialized

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
POSTS_PER_BLOCK = 512
SHINGLES_PER_TASK = 1_000_000


class NearDuplicateFinder:
    """Near-duplicate search over a set of posts, with shingles computed once and reused across searches."""

    def __init__(
        self,
        posts: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = SIMILARITY_THRESHOLD,
        block_posts: int = POSTS_PER_BLOCK,
    ):
        self.threshold = threshold
        self.block_posts = block_posts
        shingled = posts.select("post_id", text.tokenize("body").alias("words")).select(
            "post_id",
            F.unhex(F.sha2(F.array_join("words", " "), 256)).alias("digest"),
            text.shingle_hashes(F.col("words"), shingle_words).alias("shingles"),
        )
        self._texts = materialized(
            shingled.withColumn("size", F.size("shingles"))
        ).filter(F.col("size") > 0)
        self._groups = self._texts.groupBy("digest").agg(
            F.min("post_id").alias("original"), F.count("*").alias("copies")
        )
        self._members = skew_safe_join(self._texts, self._groups, ["digest"]).select(
            "post_id", "original", "copies"
        )
        exact_duplicates = self._members.filter(
            F.col("post_id") != F.col("original")
        ).select("post_id")
        self._originals = self._texts.join(
            materialized(exact_duplicates), "post_id", "left_anti"
        )

    def near_duplicates(self) -> DataFrame:
        """Return every pair ``post_a`` < ``post_b`` whose ``similarity`` is at least the threshold."""
        return self._with_copies(self._compare(self._prefix_buckets()))

    def likely_near_duplicates(self, seed: int = 42) -> DataFrame:
        """Approximate ``near_duplicates`` with MinHash LSH, shuffling 16 rows per post instead of one per word.

        Finds nearly all pairs and returns no false positives.
        """
        bands = self._originals.select(
            "post_id", minhash_bands(F.col("shingles"), seed).alias("bands")
        )
        bucket_entries = _find_colliding_buckets(
            checkpoint_reliably(bands).select(
                "post_id", F.explode("bands").alias("bucket")
            )
        )
        return self._with_copies(self._compare(bucket_entries))

    def earliest_duplicates(self) -> DataFrame:
        """Return each post that has a near-duplicate with a lower id, with the lowest such id as ``duplicate_of``.

        Each post is first compared only with the leader (lowest id) of each of its buckets. After a match, only lower
        ids remain to be checked, so a large near-duplicate cluster costs a few comparisons per post instead of all pairs.
        """
        non_leader_entries = self._prefix_buckets().filter(
            F.col("leader") < F.col("post_id")
        )
        matches = checkpoint_reliably(self._lowest_similar_leader(non_leader_entries))
        remaining_candidates = checkpoint_reliably(
            _get_remaining_candidates(non_leader_entries, matches)
        )
        if not remaining_candidates.isEmpty():
            pairs = self._compare(remaining_candidates, needed=F.col("is_rival"))
            matches = matches.union(
                pairs.select(
                    F.greatest("post_a", "post_b"), F.least("post_a", "post_b")
                )
            )
        earliest_matches = matches.groupBy(F.col("post_id").alias("original")).agg(
            F.min("duplicate_of").alias("duplicate_of")
        )
        return (
            skew_safe_join(self._members, earliest_matches, ["original"], "left")
            .select(
                "post_id", F.coalesce("duplicate_of", "original").alias("duplicate_of")
            )
            .filter(F.col("duplicate_of") < F.col("post_id"))
        )

    def _prefix_buckets(self) -> DataFrame:
        """Bucket posts by their rarest shingles (prefix and positional filtering; Bayardo et al. 2007, Xiao et al. 2008).

        With shingles sorted by ascending document frequency, the first one that two similar posts share must leave
        enough shingles to reach the threshold, even against the smallest post that contains it. Boilerplate is frequent
        and sorts last, so it produces no buckets.
        """
        # Each post yields hundreds of mostly distinct shingles, so partition by shingle count rather than input size.
        num_shingles = self._texts.agg(F.sum("size")).first()[0] or 0
        num_partitions = max(
            math.ceil(num_shingles / SHINGLES_PER_TASK),
            get_shuffle_partitions(self._texts.sparkSession),
        )
        shingles = self._originals.select(
            "post_id", "size", F.explode("shingles").alias("bucket")
        )
        shingle_stats = shingles.repartition(num_partitions, "bucket").groupBy("bucket")
        shingle_stats = shingle_stats.agg(
            F.count("*").alias("holders"), F.min("size").alias("smallest")
        )
        shared_shingles = materialized(shingle_stats.filter(F.col("holders") > 1))
        size = F.col("size")
        max_overlap = F.col("total") - F.col("position")
        required_overlap = self.threshold * F.greatest(
            size, (size + F.col("run.smallest")) / (1 + self.threshold)
        )
        return _find_colliding_buckets(
            shingles.repartition(num_partitions, "bucket")
            .join(
                shared_shingles.repartition(num_partitions, "bucket").hint(
                    "shuffle_hash"
                ),
                "bucket",
            )
            .repartition(num_partitions, "post_id")
            .groupBy("post_id", "size")
            .agg(
                F.count("*").alias("total"),
                F.sort_array(
                    F.collect_list(F.struct("holders", "bucket", "smallest"))
                ).alias("shared"),
            )
            .select(
                "post_id",
                "size",
                "total",
                F.posexplode("shared").alias("position", "run"),
            )
            .filter(max_overlap >= required_overlap - 1e-9)
            .select("post_id", "run.bucket")
        )

    def _lowest_similar_leader(self, non_leader_entries: DataFrame) -> DataFrame:
        post_shingles = self._texts.select("post_id", "shingles")
        matching_leader = F.when(
            text.jaccard("shingles", "leader_shingles") >= self.threshold,
            F.col("leader"),
        )
        return (
            non_leader_entries.select("post_id", "leader")
            .distinct()
            .join(
                with_shuffle_hint(post_shingles.toDF("leader", "leader_shingles")),
                "leader",
            )
            .join(with_shuffle_hint(post_shingles), "post_id")
            .groupBy("post_id")
            .agg(F.min(matching_leader).alias("duplicate_of"))
        )

    def _compare(
        self, bucket_entries: DataFrame, needed: Column | bool = True
    ) -> DataFrame:
        """Find similar pairs among the posts in ``bucket_entries``, covering at least those with a ``needed`` post.

        Posts are clustered by their lowest bucket leader (``camp``), and clusters are split into blocks of bounded size.
        One task handles each pair of blocks, comparing the posts that share a bucket with the other block. In a large
        near-duplicate cluster, a post's shingles are therefore shuffled once per paired block rather than once per pair.
        """
        clustered_posts = bucket_entries.groupBy("post_id").agg(
            F.min("leader").alias("camp"),
            F.bool_or(F.lit(needed)).alias("needed"),
            F.collect_list("bucket").alias("buckets"),
        )
        with_cluster_size = skew_safe_join(
            clustered_posts,
            clustered_posts.groupBy("camp", "needed").count(),
            ["camp", "needed"],
        )
        block_id = F.xxhash64("camp", "needed", self._shard("post_id", "count")).alias(
            "block"
        )
        post_blocks = checkpoint_reliably(
            with_cluster_size.select("post_id", block_id, "needed", "buckets")
        )
        post_buckets = post_blocks.select(
            "post_id", "block", "needed", F.explode("buckets").alias("bucket")
        )
        bucket_blocks = (
            post_buckets.select("bucket", "block", "needed")
            .distinct()
            .toDF("bucket", "other", "other_needed")
        )
        tile_key = [
            F.least("block", "other").alias("first"),
            F.greatest("block", "other").alias("second"),
        ]
        tiles = (
            salted_join(post_buckets, bucket_blocks, ["bucket"], self.block_posts)
            .filter(F.col("needed") | F.col("other_needed"))
            .select("post_id", "block", "other")
            .distinct()
            .join(
                self._texts.join(post_blocks, "post_id", "left_semi").hint("merge"),
                "post_id",
            )
            .select(
                *tile_key,
                (F.col("block") <= F.col("other")).alias("in_first"),
                "post_id",
                "shingles",
            )
        )
        return find_similar_pairs_in_tiles(
            tiles.groupBy("first", "second"), self.threshold
        )

    def _with_copies(self, similar_pairs: DataFrame) -> DataFrame:
        """Expand pairs of originals to all their exact duplicates, and add the pairs within each duplicate group."""
        duplicate_groups = self._groups.filter(F.col("copies") > 1)
        pairs = similar_pairs.union(
            duplicate_groups.select("original", "original", F.lit(1.0))
        )
        left_members = self._members.select(
            F.col("original").alias("post_a"), F.col("post_id").alias("one")
        )
        right_members = self._members.select(
            F.col("original").alias("post_b"),
            self._shard("post_id", "copies").alias("shard"),
            F.col("post_id").alias("other"),
        )
        # Shard large duplicate groups so that pair generation is spread across many tasks.
        left_expanded = pairs.join(
            right_members.select("post_b", "shard").distinct(), "post_b"
        ).join(left_members, "post_a")
        return (
            fan_out_join(left_expanded, right_members, ["post_b", "shard"])
            .filter(
                (F.col("post_a") != F.col("post_b")) | (F.col("one") < F.col("other"))
            )
            .select(
                F.least("one", "other").alias("post_a"),
                F.greatest("one", "other").alias("post_b"),
                "similarity",
            )
        )

    def _shard(self, id_col: str, group_size_col: str) -> Column:
        return F.pmod(
            F.xxhash64(id_col), F.ceil(F.col(group_size_col) / self.block_posts)
        )


def _find_colliding_buckets(bucket_entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets with more than one post, adding each bucket's lowest ``post_id`` as ``leader``."""
    bucket_stats = bucket_entries.groupBy("bucket").agg(
        F.count("*").alias("crowd"), F.min("post_id").alias("leader")
    )
    return materialized(
        skew_safe_join(
            bucket_entries, bucket_stats.filter(F.col("crowd") > 1), ["bucket"]
        ).drop("crowd")
    )


def _get_remaining_candidates(
    non_leader_entries: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the bucket entries that still need to be compared.

    These cover posts that share a bucket with an id lower than their best match so far, and those lower-id posts
    themselves, which are flagged ``is_rival``.
    """
    with_upper_bound = non_leader_entries.join(matches, "post_id", "left").withColumn(
        "below", F.coalesce("duplicate_of", "post_id")
    )
    bucket_bounds = with_upper_bound.groupBy("bucket").agg(
        F.min("post_id").alias("lowest"), F.max("below").alias("highest_bound")
    )
    return (
        skew_safe_join(with_upper_bound, bucket_bounds, ["bucket"])
        .withColumn("is_rival", F.col("post_id") < F.col("highest_bound"))
        .filter(F.col("is_rival") | (F.col("lowest") < F.col("below")))
        .select("post_id", "bucket", "leader", "is_rival")
    )
