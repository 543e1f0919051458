"""Merkle tree construction and proof generation for nodes with known positions, one slot array at a time.

A *block* is a range of ``2 ** levels`` consecutive nodes in one group. The block key and each node's slot are derived
from the position, so a hash shuffle co-locates the nodes and no sort is needed. One task reduces a block by ``levels``
levels, and the ``top`` nodes of the blocks form the next *tier*. Four tiers of the default size hold a trillion leaves.

A parent is the hash of its two children, and a trailing node without a sibling is hashed alone. Nodes are 32 bytes and
are hashed as hex strings.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_BYTES = 32
BLOCK_KEY = ["group", "block"]
GROUP_COLUMN = "group struct<name: string>"
PROOF_COLUMNS = "siblings array<string>, on_left array<boolean>"
PROOF_FIELDS = {"siblings": pa.list_(pa.string()), "on_left": pa.list_(pa.bool_())}


def hash_nodes(*nodes: str) -> str:
    """Return the SHA-256 of the concatenated hex digests."""
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


class MerkleProof(NamedTuple):
    """The sibling hash at each level, bottom up, and whether it is the left child. Empty for a single-node tree."""

    siblings: Sequence[str]
    on_left: Sequence[bool]

    def fold(self, node: str) -> str:
        """Compute the root hash by applying this proof to ``node``."""
        for sibling, is_left in zip(self.siblings, self.on_left):
            node = hash_nodes(sibling, node) if is_left else hash_nodes(node, sibling)
        return node


class MerkleSubtree:
    """The Merkle subtree over one block's ``slots``. ``width`` is the group's node count on that tier."""

    def __init__(self, slots: bytes, width: int, levels: int):
        self.rows = [
            [
                slots[offset : offset + NODE_BYTES].hex()
                for offset in range(0, len(slots), NODE_BYTES)
            ]
        ]
        for _ in range(min(levels, (width - 1).bit_length())):
            children = self.rows[-1]
            self.rows.append(
                [hash_nodes(*children[i : i + 2]) for i in range(0, len(children), 2)]
            )

    def proof(self, slot: int, top_proof: MerkleProof) -> MerkleProof:
        """Return the proof from ``slot`` to the block's top node, extended with ``top_proof``."""
        indices = [slot >> level for level in range(len(self.rows) - 1)]
        siblings = [
            row[idx ^ 1] if idx ^ 1 < len(row) else ""
            for row, idx in zip(self.rows, indices)
        ]
        return MerkleProof(
            [*siblings, *top_proof.siblings],
            [*[bool(idx & 1) for idx in indices], *top_proof.on_left],
        )


@dataclass(frozen=True)
class SlotArrays:
    """Builds Merkle trees and generates their proofs in blocks of ``levels`` levels."""

    levels: int = 10

    def __post_init__(self):
        if self.levels < 1:
            raise ValueError("A block must span at least one level")

    def in_blocks(self, nodes: DataFrame) -> DataFrame:
        """Replace ``position`` with the ``block`` and ``slot`` columns derived from it."""
        position = F.col("position")
        block_columns = {
            "block": F.shiftright(position, self.levels),
            "slot": position % 2**self.levels,
        }
        return nodes.withColumns(block_columns).drop("position")

    def pack(self, nodes: DataFrame) -> DataFrame:
        """Aggregate ``group``, ``width``, ``position`` and ``node`` rows into each block's ``slots`` and ``top``."""

        def pack_block(block: pa.Table) -> pa.Table:
            slots = np.empty((len(block), NODE_BYTES), np.uint8)
            node_bytes = np.frombuffer(b"".join(block["node"].to_pylist()), np.uint8)
            slots[block["slot"].to_numpy()] = node_bytes.reshape(slots.shape)
            (top,) = MerkleSubtree(
                slots.tobytes(), block["width"][0].as_py(), self.levels
            ).rows[-1]
            key = block.select([*BLOCK_KEY, "width"]).slice(0, 1)
            return key.append_column("slots", [[slots.tobytes()]]).append_column(
                "top", [[bytes.fromhex(top)]]
            )

        blocks = self.in_blocks(
            nodes.select("group", "width", "position", "node")
        ).groupBy(*BLOCK_KEY)
        return blocks.applyInArrow(
            pack_block,
            f"{GROUP_COLUMN}, block long, width long, slots binary, top binary",
        )

    def next_tier(self, blocks: DataFrame) -> DataFrame:
        """Return the blocks' top nodes as the next tier's input to ``pack``."""
        width = F.shiftright(F.col("width") - 1, self.levels) + 1
        return blocks.select("group", width, "block", "top").toDF(
            "group", "width", "position", "node"
        )

    def unpack(self, blocks: DataFrame) -> DataFrame:
        """Return each node's ``group``, ``position`` and full proof. Blocks must include their top node's proof."""

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(
                {
                    "group": pa.struct({"name": pa.string()}),
                    "position": pa.int64(),
                    **PROOF_FIELDS,
                }
            )
            for batch in batches:
                for block in batch.to_pylist():
                    tree, top_proof = self.open(block)
                    offset, slots = block["block"] << self.levels, range(
                        len(tree.rows[0])
                    )
                    rows = [
                        (block["group"], offset + slot, *tree.proof(slot, top_proof))
                        for slot in slots
                    ]
                    yield pa.record_batch(list(zip(*rows)), schema)

        return blocks.mapInArrow(
            unpack_blocks, f"{GROUP_COLUMN}, position long, {PROOF_COLUMNS}"
        )

    def open(self, block: dict) -> tuple[MerkleSubtree, MerkleProof]:
        """Rebuild a stored block's subtree and return it with the proof of its top node."""
        return MerkleSubtree(block["slots"], block["width"], self.levels), MerkleProof(
            block["siblings"], block["on_left"]
        )
