"""A Merkle tree whose root commits to every row of a dataset, with a short inclusion proof for each row.

Each row is a leaf. A group's leaves, ordered by ``doc_id``, hash to its *subroot*, and the subroots, ordered by group
name, hash to the *root*. A manifest is a directory containing:

- ``*/ranks``: the bitmap index that gives each row's leaf position.
- ``*/blocks``: the leaves packed into slot arrays, each with its subroot and the proof from the block's top node to
  the root. This takes about 32 bytes per row, because row-level proofs are computed on demand.
- ``manifest.json``: the root and the layout. It is written last and points to the successful attempt's directory.
"""

import json
import uuid
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.llm.common.frames import (
    step_settings,
    stored,
    materialize_summary,
    with_exclusive_cumsum,
)
from quaymill.llm.manifest.changes import Version, changed_rows
from quaymill.llm.manifest.ranks import RankIndex
from quaymill.llm.manifest.trees import (
    BLOCK_KEY,
    PROOF_COLUMNS,
    PROOF_FIELDS,
    SlotArrays,
)
from quaymill.operators.common.joins import repartition_for_fan_out
from quaymill.sources import files
from quaymill.sources.workspace import releasing_stages

ROWS_PER_SHARD = 4096


@dataclass(frozen=True)
class ManifestLayout:
    """The ``fields`` hashed into each leaf, the grouping column, and the number of tree levels per slot array."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    block_levels: int = 10

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``group``, ``id`` and leaf hash ``node``.

        The hash is the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null.
        """
        values = [F.col(name).cast("string") for name in self.fields]
        encoded = [
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        ]
        node = F.unhex(F.sha2(F.concat(*encoded), 256))
        return docs.select(
            _null_safe_group_key(F.col(self.group_by)),
            F.col("doc_id").cast("long").alias("id"),
            node.alias("node"),
        )


def _null_safe_group_key(name: Column) -> Column:
    """Wrap the group name in a struct to get a null-safe join key. A null name sorts first."""
    return F.struct(name.cast("string").alias("name")).alias("group")


class Manifest:
    """A Merkle manifest stored in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @releasing_stages()
    def write(
        self, docs: DataFrame, layout: ManifestLayout = ManifestLayout()
    ) -> "Manifest":
        """Write a new manifest for ``docs``. Full texts are hashed map-side and never shuffled.

        Any field may be null, and null hashes differently from an empty string. A null group sorts first, as does a
        null id within its group. Each id has one leaf per group: duplicate rows share it, and if different rows have
        the same id, the smallest hash is kept, so ``verify`` flags the others. An empty table has
        no root.
        """
        if "manifest.json" in files.list_names(self.spark, self.path):
            raise FileExistsError(f"{self.path} already holds a manifest")
        arrays = SlotArrays(layout.block_levels)
        attempt_id = uuid.uuid4().hex
        leaves = stored(
            layout.leaves(docs).groupBy("group", "id").agg(F.min("node").alias("node"))
        )
        index = RankIndex.build(leaves)
        sizes = materialize_summary(
            index.group_sizes().withColumnRenamed("size", "width")
        )
        n_leaves, max_width, n_groups = sizes.agg(
            F.sum("width"), F.max("width"), F.count("*")
        ).first()
        group_tiers = _build_tiers(
            arrays, index.rank(leaves).join(sizes, "group"), max_width or 0
        )

        subroots = group_tiers[-1].select("group", F.col("top").alias("node"))
        subroots = materialize_summary(
            with_exclusive_cumsum(subroots, "group", F.lit(1), "position")
        )
        root_tree_leaves = subroots.withColumns(
            {
                "group": _null_safe_group_key(F.lit(None)),
                "width": F.lit(n_groups).cast("long"),
            }
        )
        root_tiers = _build_tiers(arrays, root_tree_leaves, n_groups)
        root = root_tiers[-1].select("top").first()

        empty_proof = {
            "siblings": F.array().cast("array<string>"),
            "on_left": F.array().cast("array<boolean>"),
        }
        subroot_proofs = arrays.unpack(
            _propagate_proofs(
                arrays, root_tiers, root_tiers[-1].withColumns(empty_proof)
            )
        ).drop("group")
        subroot_proofs = subroot_proofs.join(subroots.drop("node"), "position").drop(
            "position"
        )
        blocks = _propagate_proofs(
            arrays, group_tiers, group_tiers[-1].join(subroot_proofs, "group")
        )
        blocks = blocks.join(
            subroots.select("group", F.lower(F.hex("node")).alias("subroot")), "group"
        )
        with step_settings(self.spark):
            blocks.write.parquet(f"{self.path}/{attempt_id}/blocks")
            index.containers.write.parquet(f"{self.path}/{attempt_id}/ranks")
        summary = {
            "root": root.top.hex() if root else None,
            "n_leaves": n_leaves or 0,
            "n_groups": n_groups,
        }
        summary |= {"layout": asdict(layout), "folder": attempt_id}
        files.publish_text(
            self.spark, f"{self.path}/manifest.json", json.dumps(summary, indent=1)
        )
        return self

    def summary(self) -> dict:
        """Read the manifest metadata, including ``root``, ``n_leaves``, ``n_groups`` and ``layout``."""
        return json.loads(files.read_text(self.spark, f"{self.path}/manifest.json"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify ``docs``, either the full dataset or a subset, against the Merkle root.

        For each distinct row, returns its ``doc_id``; the committed ``leaf``, ``subroot`` and ``root`` for its
        position; the proof as ``siblings`` and ``on_left``; the ``folded_root`` recomputed from that proof and the
        row's current contents; and ``verified``, which is true if the two roots match. A row whose id is missing from
        its group has no leaf or proof and fails verification. Proofs are generated in the last stage and never shuffled.
        """
        summary = self.summary()
        layout, (index, blocks) = ManifestLayout(**summary["layout"]), self._tables(
            summary
        )
        arrays = SlotArrays(layout.block_levels)
        claims = stored(arrays.in_blocks(index.rank(layout.leaves(docs).distinct())))
        unmatched = claims.filter(F.isnull("block")).select("id")
        proofs = _generate_proofs(
            arrays, claims.dropna(subset=["block"]), blocks
        ).unionByName(unmatched, allowMissingColumns=True)
        root = F.lit(summary["root"]).cast("string")
        verified = F.coalesce(F.col("folded_root") == root, F.lit(False)).alias(
            "verified"
        )
        return proofs.select(
            F.col("id").alias("doc_id"),
            "leaf",
            "subroot",
            root.alias("root"),
            *PROOF_FIELDS,
            "folded_root",
            verified,
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``group`` of each leaf with no matching row in ``docs``."""
        summary = self.summary()
        missing_ids = (
            self._tables(summary)[0]
            .ids()
            .subtract(ManifestLayout(**summary["layout"]).leaves(docs).drop("node"))
        )
        return missing_ids.select(
            F.col("id").alias("doc_id"), F.col("group.name").alias("group")
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return the ``doc_id``, ``group`` and ``change`` of each added, changed or removed row. Reads no documents.

        A row that changed groups is removed from the old group and added to the new one. Either dataset may be empty.
        """
        summaries = [previous.summary(), self.summary()]
        old_layout, new_layout = (
            ManifestLayout(**summary["layout"]) for summary in summaries
        )
        if (old_layout.fields, old_layout.group_by) != (
            new_layout.fields,
            new_layout.group_by,
        ) or "doc_id" not in new_layout.fields:
            raise ValueError(
                "Both manifests must group alike and hash the same fields, doc_id among them"
            )
        old_version = Version(*previous._tables(summaries[0]), old_layout.block_levels)
        return changed_rows(
            old_version, Version(*self._tables(summaries[1]), new_layout.block_levels)
        )

    def _tables(self, summary: dict) -> tuple[RankIndex, DataFrame]:
        data_dir = f"{self.path}/{summary['folder']}"
        return RankIndex(
            self.spark.read.parquet(f"{data_dir}/ranks")
        ), self.spark.read.parquet(f"{data_dir}/blocks")


def _build_tiers(
    arrays: SlotArrays, nodes: DataFrame, max_width: int
) -> list[DataFrame]:
    """Build and materialize the blocks of each tier, bottom-up, until every group fits in a single block."""
    tiers = [materialize_summary(arrays.pack(nodes))]
    while max_width > 2 ** (arrays.levels * len(tiers)):
        tiers.append(materialize_summary(arrays.pack(arrays.next_tier(tiers[-1]))))
    return tiers


def _propagate_proofs(
    arrays: SlotArrays, tiers: list[DataFrame], blocks_with_proofs: DataFrame
) -> DataFrame:
    """Propagate proofs down from the top tier's ``blocks_with_proofs`` and return the leaf blocks with their proofs."""
    for tier in tiers[-2::-1]:
        blocks_with_proofs = tier.join(
            arrays.unpack(blocks_with_proofs).withColumnRenamed("position", "block"),
            BLOCK_KEY,
        )
    return blocks_with_proofs


def _generate_proofs(
    arrays: SlotArrays, claims: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Cogroup ``claims`` with their blocks to generate proofs. Skewed blocks are salted and replicated across tasks."""
    hash_fields = dict.fromkeys(["leaf", "subroot", "folded_root"], pa.string())
    schema = pa.schema({"id": pa.int64(), **hash_fields, **PROOF_FIELDS})

    def generate_block_proofs(block_claims: pa.Table, block: pa.Table) -> pa.Table:
        if not len(block_claims):
            return schema.empty_table()
        (block,), rows = block.to_pylist(), []
        tree, block_proof = arrays.open(block)
        for doc_id, slot, node in zip(
            *block_claims.select(["id", "slot", "node"]).to_pydict().values()
        ):
            proof = tree.proof(slot, block_proof)
            rows.append(
                (
                    doc_id,
                    tree.rows[0][slot],
                    block["subroot"],
                    proof.fold(node.hex()),
                    *proof,
                )
            )
        return pa.table(list(zip(*rows)), schema=schema)

    skewed_blocks = claims.groupBy(*BLOCK_KEY).agg(
        F.ceil(F.count("*") / ROWS_PER_SHARD).alias("shards")
    )
    skewed_blocks = stored(skewed_blocks.filter(F.col("shards") > 1))
    n_shards = F.coalesce("shards", F.lit(1))
    salted = claims.join(skewed_blocks, BLOCK_KEY, "left").withColumn(
        "shard", F.pmod(F.xxhash64("node"), n_shards)
    )
    replicated = blocks.join(skewed_blocks, BLOCK_KEY, "left").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    grouped_claims, grouped_blocks = (
        repartition_for_fan_out(df.drop("shards"), *BLOCK_KEY, "shard").groupBy(
            *BLOCK_KEY, "shard"
        )
        for df in (salted, replicated)
    )
    output_ddl = (
        f"id long, leaf string, subroot string, folded_root string, {PROOF_COLUMNS}"
    )
    return grouped_claims.cogroup(grouped_blocks).applyInArrow(
        generate_block_proofs, output_ddl
    )
