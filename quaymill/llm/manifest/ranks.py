"""Compute the rank of an id within its group from compressed bitmaps, without sorting the rows.

Each id is one bit of a 64-bit *word*, and 64 words form a *container*. A container stores only its non-empty
``words``, a ``mask`` marking which words those are, and the cumulative popcount before each. Empty containers are
omitted (following Chambi et al. 2016). Each task sets the bits for its rows, and the partial bitmaps are merged with
bitwise OR. A prefix sum gives the number of ids before each container, so a rank costs two lookups and two popcounts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.llm.common.frames import keeps_only_result, stored, with_exclusive_cumsum
from quaymill.operators.common.joins import skew_safe_join

WORD_SHIFT = 6
WORD_BITS = 2**WORD_SHIFT


def _container_key(group: Column, id_col: Column) -> Column:
    """Return the container key for an id. A null id gets its own container, which sorts first in its group."""
    return F.struct(
        group.alias("group"), F.shiftright(id_col, 2 * WORD_SHIFT).alias("number")
    )


def _place(id_col: Column, shift: int) -> Column:
    return F.coalesce(
        F.shiftright(id_col, shift).bitwiseAND(WORD_BITS - 1).cast("int"), F.lit(0)
    )


def _bit_mask(bit_pos: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_pos)


def _count_bits_below(bits: Column, bit_pos: Column) -> Column:
    high_mask = F.call_function("shiftleft", F.lit(-1).cast("long"), bit_pos)
    return F.bit_count(bits.bitwiseAND(F.bitwise_not(high_mask)))


def _set_bit_positions(bits: Column) -> Column:
    return F.filter(
        F.sequence(F.lit(0), F.lit(WORD_BITS - 1)),
        lambda bit_pos: F.bit_get(bits, bit_pos) == 1,
    )


@dataclass(frozen=True)
class RankIndex:
    """The bitmap ``containers`` of all groups. ``group`` is a non-null struct and ``id`` is a nullable long."""

    containers: DataFrame

    @classmethod
    def build(cls, df: DataFrame) -> "RankIndex":
        """Index the ``group`` and ``id`` columns of ``df``. Duplicates set the same bit, so they count once."""
        return cls(_with_rank_offsets(_aggregate_bitmaps(df)))

    def group_sizes(self) -> DataFrame:
        """Return each ``group`` with its id count as ``size``."""
        return self.containers.groupBy(F.col("container.group").alias("group")).agg(
            F.sum("size").alias("size")
        )

    def rank(self, df: DataFrame) -> DataFrame:
        """Add ``position`` to ``df``: the 0-based rank of ``id`` within its ``group``, or null if it is not indexed."""
        id_col = F.col("id")
        word_pos = _place(id_col, WORD_SHIFT)
        bit_pos = _place(id_col, 0)
        word_index = _count_bits_below(F.col("mask"), word_pos)
        word = F.get("words", word_index)
        is_present = (F.bit_get("mask", word_pos) == 1) & (
            F.bit_get(word, bit_pos) == 1
        )
        position = (
            F.col("before")
            + F.get("counts", word_index)
            + _count_bits_below(word, bit_pos)
        )
        keyed = df.withColumn("container", _container_key(F.col("group"), id_col))
        joined = keyed.join(self.containers, "container", "left")
        return joined.select(
            *df.columns, F.when(is_present, position).alias("position")
        )

    def ids(self) -> DataFrame:
        """Decode the bitmaps into one row per indexed ``group`` and ``id``."""
        words = F.arrays_zip(
            _set_bit_positions(F.col("mask")).alias("word_place"),
            F.col("words").alias("word"),
        )
        bits = self.containers.select("container.*", F.inline(words))
        bits = bits.withColumn(
            "bit_place", F.explode(_set_bit_positions(F.col("word")))
        )
        id_col = (
            F.col("number") * WORD_BITS + F.col("word_place")
        ) * WORD_BITS + F.col("bit_place")
        return bits.select("group", id_col.alias("id"))


def _aggregate_bitmaps(df: DataFrame) -> DataFrame:
    def add_popcount(counts: Column, word: Column) -> Column:
        return F.array_append(counts, F.element_at(counts, -1) + F.bit_count(word))

    id_col = F.col("id")
    words_by_pos = F.map_from_entries(F.collect_list(F.struct("place", "word")))
    return (
        df.groupBy(
            _container_key(F.col("group"), id_col).alias("container"),
            _place(id_col, WORD_SHIFT).alias("place"),
        )
        .agg(F.bit_or(_bit_mask(_place(id_col, 0))).alias("word"))
        .groupBy("container")
        .agg(
            F.bit_or(_bit_mask(F.col("place"))).alias("mask"),
            words_by_pos.alias("by_place"),
        )
        .withColumn(
            "words",
            F.transform(
                _set_bit_positions(F.col("mask")),
                lambda word_pos: F.col("by_place")[word_pos],
            ),
        )
        .withColumn("counts", F.aggregate("words", F.array(F.lit(0)), add_popcount))
        .select(
            "container",
            "mask",
            "words",
            "counts",
            F.element_at("counts", -1).cast("long").alias("size"),
        )
    )


@keeps_only_result
def _with_rank_offsets(containers: DataFrame) -> DataFrame:
    """Add ``before``, the number of ids preceding each container in its group. A group need not fit in one task."""
    with_offsets = with_exclusive_cumsum(
        stored(containers), "container", F.col("size"), "start"
    )
    with_offsets = with_offsets.withColumn("group", F.col("container.group"))
    group_starts = with_offsets.groupBy("group").agg(F.min("start").alias("first"))
    rank_offset = (F.col("start") - F.col("first")).alias("before")
    return skew_safe_join(with_offsets, group_starts, ["group"]).select(
        *containers.columns, rank_offset
    )
