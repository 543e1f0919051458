"""Diff two versions of a dataset using only their manifests.

Blocks with the same root hash (``top``) contain the same rows and are skipped. In the other blocks, a leaf present on
both sides has only moved. The remaining leaves are resolved to ids by decoding only the bitmaps that cover their
positions.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.llm.common.frames import keeps_only_result, stored
from quaymill.llm.manifest.ranks import RankIndex
from quaymill.llm.manifest.trees import BLOCK_KEY, NODE_BYTES


class Version(NamedTuple):
    """One manifest's rank ``index``, its leaf ``blocks``, and the number of tree ``levels`` per block."""

    index: RankIndex
    blocks: DataFrame
    levels: int

    def leaves_outside(self, other: "Version") -> DataFrame:
        """Return the ``group``, ``block``, ``position`` and ``node`` of each leaf in a block missing from ``other``."""
        slot = F.col("slot")
        last_slot = (F.length("slots") / NODE_BYTES).cast("int") - 1
        position = F.shiftleft("block", self.levels) + slot
        node = F.substring("slots", slot * NODE_BYTES + 1, NODE_BYTES)
        return (
            self.blocks.join(
                other.blocks.select("group", "top"), ["group", "top"], "left_anti"
            )
            .withColumn("slot", F.explode(F.sequence(F.lit(0), last_slot)))
            .select(*BLOCK_KEY, position.alias("position"), node.alias("node"))
        )

    def ids_of(self, leaves: DataFrame) -> DataFrame:
        """Look up the ``group`` and ``id`` of ``leaves``, which should already be materialized."""
        first_block, last_block = (
            F.shiftright(F.col("before") + offset, self.levels)
            for offset in (0, F.col("size") - 1)
        )
        block_cols = {
            "group": F.col("container.group"),
            "block": F.explode(F.sequence(first_block, last_block)),
        }
        containers = self.index.containers
        container_keys = (
            containers.withColumns(block_cols)
            .join(leaves.select(*BLOCK_KEY).distinct(), BLOCK_KEY)
            .select("container")
        )
        index = RankIndex(
            stored(containers.join(container_keys, "container", "left_semi"))
        )
        return (
            index.rank(index.ids())
            .join(leaves, ["group", "position"], "left_semi")
            .drop("position")
        )


@keeps_only_result
def changed_rows(old: Version, new: Version) -> DataFrame:
    """Return the ``doc_id``, ``group`` and ``change`` (added, changed or removed) of each row that differs."""
    old_leaves = stored(old.leaves_outside(new))
    new_leaves = stored(new.leaves_outside(old))
    old_ids = old.ids_of(
        stored(old_leaves.join(new_leaves, ["group", "node"], "left_anti"))
    ).withColumn("was", F.lit(True))
    new_ids = new.ids_of(
        stored(new_leaves.join(old_leaves, ["group", "node"], "left_anti"))
    ).withColumn("is", F.lit(True))
    change_type = (
        F.when(F.isnull("was"), "added")
        .when(F.isnull("is"), "removed")
        .otherwise("changed")
    )
    # Wrap the join key in a struct to make the join null-safe.
    old_ids, new_ids = (
        df.withColumn("row", F.struct("group.name", "id")).drop("group", "id")
        for df in (old_ids, new_ids)
    )
    return (
        old_ids.join(new_ids, "row", "full")
        .select("row.id", "row.name", change_type)
        .toDF("doc_id", "group", "change")
    )
