"""Collapse near-duplicate shingle sets into equivalence classes without changing any Jaccard similarity.

Pages generated from one template differ by a serial number or timestamp, so each has shingles that are unique within
its component. Those count towards the set size but never towards an intersection. Sets with the same size and the same
shared shingles are therefore *equivalent*: any third set is equally similar to all of them, so only one representative
needs to be compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.llm.common.frames import keeps_only_result, stored
from quaymill.llm.similarity.sketches import compute_shingle_set
from quaymill.operators.common.joins import with_shuffle_hint, skew_safe_join

HASH_HALVES = ("high", "low")


@keeps_only_result
def find_twins(sets: DataFrame, shingle_words: int) -> DataFrame:
    """Group distinct sets, given as ``component``, ``node``, ``copies`` and encoded ``text``, into equivalence classes.

    For each ``node``, return the smallest node in its class as ``twin``, the total copies of the other members as
    ``twin_copies``, and the Jaccard ``similarity`` between any two members.
    """

    @F.arrow_udf("array<long>")
    def shingle_udf(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            compute_shingle_set(utf8, shingle_words).view(np.int64)
            for utf8 in texts.to_pylist()
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    sets = stored(
        sets.select(
            "component", "node", "copies", shingle_udf("text").alias("shingles")
        )
    )
    digests = _digest_shared_shingles(
        sets.select("component", "node", F.explode("shingles").alias("shingle"))
    )
    signatures = stored(
        sets.withColumn("size", F.size("shingles"))
        .drop("shingles")
        .join(with_shuffle_hint(digests), "node")
    )
    class_keys = ["component", "size", "n_shared", *HASH_HALVES]
    classes = signatures.groupBy(*class_keys).agg(
        F.min("node").alias("twin"), F.sum("copies").alias("all_copies")
    )
    return skew_safe_join(signatures, with_shuffle_hint(classes), class_keys).select(
        "node",
        "twin",
        (F.col("all_copies") - F.col("copies")).alias("twin_copies"),
        (F.col("n_shared") / (2.0 * F.col("size") - F.col("n_shared"))).alias(
            "similarity"
        ),
    )


def _digest_shared_shingles(node_shingles: DataFrame) -> DataFrame:
    """Return the count and a 128-bit digest of the shingles each node shares with another node in its component.

    Unique shingles are subtracted from the full set, so template shingles are only aggregated, never used as join keys.
    """
    counts = node_shingles.groupBy("component", "shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_shingles = counts.filter(F.col("holders") == 1).select(
        "node", "shingle", F.lit(-1).alias("sign")
    )
    signed_shingles = node_shingles.select(
        "node", "shingle", F.lit(1).alias("sign")
    ).union(unique_shingles)
    digest_cols = [
        F.bit_xor(F.xxhash64(F.lit(half), "shingle")).alias(half)
        for half in HASH_HALVES
    ]
    return signed_shingles.groupBy("node").agg(
        F.sum("sign").alias("n_shared"), *digest_cols
    )


def collapse_equivalent_sets(sets: DataFrame, equivalences: DataFrame) -> DataFrame:
    """Keep one representative per equivalence class, with ``copies`` summed over the class."""
    return (
        sets.join(with_shuffle_hint(equivalences), "node", "left")
        .filter(F.coalesce("twin", "node") == F.col("node"))
        .withColumn("copies", F.col("copies") + F.coalesce("twin_copies", F.lit(0)))
        .select(*sets.columns)
    )


def expand_equivalent_sets(
    verified_edges: DataFrame, equivalences: DataFrame, threshold: float
) -> DataFrame:
    """Extend the materialised ``node``, ``other`` and ``links`` edges of collapsed sets to all class members."""
    link_counts = verified_edges.groupBy(F.col("node").alias("twin")).agg(
        F.sum("links").alias("links")
    )
    inherited_links = F.coalesce(
        F.when(F.col("node") != F.col("twin"), F.col("links")), F.lit(0)
    )
    intra_class_links = F.when(
        F.col("similarity") >= threshold, F.col("twin_copies")
    ).otherwise(0)
    new_edges = skew_safe_join(
        equivalences, with_shuffle_hint(link_counts), ["twin"], "left"
    )
    new_edges = new_edges.select(
        "node",
        F.col("twin").alias("other"),
        (inherited_links + intra_class_links).alias("links"),
    )
    return verified_edges.unionByName(new_edges.filter(F.col("links") > 0))
