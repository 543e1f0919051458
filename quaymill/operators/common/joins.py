"""Join and repartitioning helpers that keep tasks balanced under key skew or high fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.sources.workspace import materialized


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` aggregated by the same keys, while allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) only splits a hot key if both sides come directly from a shuffle, but the lookup's
    aggregation would run in the same stage as the join. An extra join key derived from the others forces a new shuffle.
    A small enough lookup is still broadcast.
    """
    left, right = (side.withColumn("_key_hash", F.hash(*keys)) for side in (df, lookup))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    shard_rows: int = 256,
    how: str = "inner",
) -> DataFrame:
    """Run a many-to-many inner or left join, salting hot keys to spread the large output across tasks.

    For a key with more than ``shard_rows`` distinct left rows, the left rows are hashed into shards and the right rows
    are replicated to every shard. The left side is scanned twice.
    """
    hot_keys = (
        left.groupBy(*keys)
        .agg(F.ceil(F.count("*") / shard_rows).alias("_shards"))
        .filter(F.col("_shards") > 1)
    )
    hot_keys = materialized(hot_keys)
    num_shards = F.coalesce("_shards", F.lit(1))
    salted_left = left.join(hot_keys, list(keys), "left").withColumn(
        "_shard", F.pmod(F.xxhash64(*left.columns), num_shards)
    )
    replicated_right = right.join(hot_keys, list(keys), "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return fan_out_join(
        salted_left.drop("_shards"),
        replicated_right.drop("_shards"),
        [*keys, "_shard"],
        how,
    ).drop("_shard")


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a join with far more output than input across all shuffle partitions, without broadcasting."""
    return repartition_for_fan_out(left, *keys).join(
        with_shuffle_hint(right), list(keys), how
    )


def shuffle_hash_join(
    wide_df: DataFrame, narrow_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Hash join with ``narrow_df``, whose keys are unique, as the build side, so no wide row is sorted or spilled."""
    return repartition_for_fan_out(wide_df, *keys).join(
        repartition_for_fan_out(narrow_df, *keys).hint("shuffle_hash"), list(keys), how
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``, so that neither side is broadcast.

    Spark estimates size from the compressed files and does not account for explodes, so it may otherwise broadcast a
    side that is a hundred times larger than estimated.
    """
    return df.hint("merge")


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out. Based on input size, Spark would use too few."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
