"""Convert conversation logs to training text, dropping snapshots that are prefixes of longer conversations.

Chat services often log the full conversation under a new id after every reply. Training on every snapshot would
overrepresent the early turns. A rolling hash identifies each prefix of each conversation, and an anti-join keeps only
the conversations that are not a prefix of another. Uses only built-in Spark functions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymill.functions.text import fill_template, null_to_empty
from quaymill.llm.common.frames import keeps_only_result, stored

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 4096
LAST_PART = 2**63 - 1
HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn's text, and the role whose turns the model is trained on."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def escape(self, text: Column, is_role: bool = False) -> Column:
        """Escape template delimiters in the text by replacing their first character with ``&#code;``.

        This stops content from closing its turn or opening another. In a role, whitespace delimiters are escaped too.
        """
        literals = [*self.opening.split("{role}"), self.closing]
        for delim in filter(
            None,
            dict.fromkeys(
                literal.strip() or (literal if is_role else "") for literal in literals
            ),
        ):
            text = F.regexp_replace(
                text,
                f"{re.escape(delim[0])}(?={re.escape(delim[1:])})",
                f"&#{ord(delim[0])};",
            )
        return text


def _clean_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Normalize turns, adding a ``part`` number and an ``order`` sort key that ends in a 128-bit content hash."""
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = null_to_empty("text")
    content_hashes = [
        F.xxhash64(F.lit(half), role, text).alias(half) for half in HASH_HALVES
    ]
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(LAST_PART)).alias("part"),
        F.struct("turn", *content_hashes).alias("order"),
        role.alias("role"),
        text.alias("text"),
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return one row per prefix with its ``conv_id``, ``length``, both hash halves and an ``is_whole`` flag.

    A prefix hash is the XOR of its turns' hashes, each mixed with the turn's position. It is computed as a running XOR
    within each part and then combined with the preceding parts, so no task has to hold an entire conversation.
    """
    part_keys = ["conv_id", "part"]
    conv_window = Window.partitionBy("conv_id")
    preceding_parts_window = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*part_keys)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    distinct_turns = stored(turns.select(*part_keys, "order").distinct())
    part_counts = distinct_turns.groupBy(*part_keys).count()
    part_counts = part_counts.select(
        *part_keys,
        F.coalesce(F.sum("count").over(preceding_parts_window), F.lit(0)).alias(
            "before"
        ),
        F.sum("count").over(conv_window).alias("n_turns"),
    )
    running_hashes = stored(
        distinct_turns.join(part_counts, part_keys)
        .withColumn("length", F.col("before") + F.count("*").over(running_window))
        .select(
            *part_keys,
            "length",
            (F.col("length") == F.col("n_turns")).alias("is_whole"),
            *[
                F.bit_xor(F.xxhash64(f"order.{half}", "length"))
                .over(running_window)
                .alias(half)
                for half in HASH_HALVES
            ],
        )
    )
    preceding_hashes = (
        running_hashes.groupBy(*part_keys)
        .agg(*[F.max_by(half, "length").alias(half) for half in HASH_HALVES])
        .select(
            *part_keys,
            *[
                F.bit_xor(half).over(preceding_parts_window).alias(f"carried_{half}")
                for half in HASH_HALVES
            ],
        )
    )
    hash_cols = [
        F.col(half).bitwiseXOR(F.coalesce(f"carried_{half}", F.lit(0))).alias(half)
        for half in HASH_HALVES
    ]
    return running_hashes.join(preceding_hashes, part_keys).select(
        "conv_id", "length", *hash_cols, "is_whole"
    )


@keeps_only_result
def maximal_conversations(
    turns: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` and ``n_copies`` of each distinct conversation that is not a prefix of a longer one.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by their sequence
    of roles and texts, not by turn numbers, and the smallest id is kept among duplicates. Rows with a null ``conv_id``
    are ignored. Duplicate rows count once, a null role becomes ``unknown`` and null text is treated as empty. Ties on
    turn number are broken by content hash, and null turn numbers sort last. ``part_turns`` does not affect the result.
    """
    prefixes = stored(_compute_prefix_hashes(_clean_turns(turns, part_turns)))
    join_keys = ["length", *HASH_HALVES]
    proper_prefixes = prefixes.filter(~F.col("is_whole")).select(*join_keys).distinct()
    agg_exprs = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")]
    conversations = prefixes.filter("is_whole").groupBy(*join_keys).agg(*agg_exprs)
    return conversations.join(proper_prefixes, join_keys, "left_anti").select(
        "conv_id", "n_copies"
    )


def _concat_segments(segments: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Concatenate each key's distinct segments in ``order_col`` order, shifting ``spans`` and summing ``n_turns``."""

    def append_offset(offsets: Column, segment: Column) -> Column:
        return F.array_append(
            offsets, F.element_at(offsets, -1) + F.length(segment["text"])
        )

    def shift_spans(segment: Column, index: Column) -> Column:
        def shift_span(span: Column) -> Column:
            return F.struct(
                *[
                    (span[field] + F.col("starts")[index]).alias(field)
                    for field in ("start", "end")
                ]
            )

        return F.transform(segment["spans"], shift_span)

    # Exploding a single-element array makes Spark compute the start offsets once rather than once per span.
    return (
        segments.groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_set(F.struct(order_col, "text", "spans", "n_turns"))
            ).alias("pieces")
        )
        .withColumn(
            "starts",
            F.explode(F.array(F.aggregate("pieces", F.array(F.lit(0)), append_offset))),
        )
        .select(
            *keys,
            F.aggregate(
                "pieces.n_turns", F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("n_turns"),
            F.array_join("pieces.text", "").alias("text"),
            F.flatten(F.transform("pieces", shift_spans)).alias("spans"),
        )
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each of the ``maximal_conversations`` as ``conv_id``, ``n_turns``, ``n_copies``, ``text`` and ``spans``.

    ``spans`` is the loss mask: the code point offsets of each turn of the trained role, including its closing
    delimiter, from ``start`` to an exclusive ``end``. Template delimiters in a role or text are escaped, and texts are
    never truncated. To limit skew, each range of ``part_turns`` turn numbers is rendered separately, so a very long
    conversation is spread across tasks and only its rendered parts are merged in one. Empty input gives no rows.
    """
    cleaned_turns = _clean_turns(turns, part_turns)
    conv_parts = (
        cleaned_turns.select("conv_id", "part")
        .distinct()
        .join(maximal_conversations(turns, part_turns), "conv_id")
    )
    conv_parts = stored(
        conv_parts.withColumn(
            "is_split", F.count("*").over(Window.partitionBy("conv_id")) > 1
        )
    )

    opening = fill_template(
        template.opening, role=template.escape(F.col("role"), is_role=True)
    )
    span = F.struct(F.length("opening").alias("start"), F.length("text").alias("end"))
    spans = F.when(F.col("role") == template.trained_role, F.array(span)).otherwise(
        F.array()
    )
    rendered_turns = (
        cleaned_turns.join(conv_parts, ["conv_id", "part"])
        .withColumn("opening", opening)
        .withColumn(
            "text",
            F.concat(
                "opening", template.escape(F.col("text")), F.lit(template.closing)
            ),
        )
        .withColumns({"spans": spans, "n_turns": F.lit(1)})
    )
    rendered_parts = _concat_segments(
        rendered_turns, ["conv_id", "part", "n_copies", "is_split"], "order"
    )
    output_cols = ("conv_id", "n_turns", "n_copies", "text", "spans")
    merged_parts = _concat_segments(
        rendered_parts.filter("is_split"), ["conv_id", "n_copies"], "part"
    )
    return (
        rendered_parts.filter(~F.col("is_split"))
        .select(*output_cols)
        .union(merged_parts.select(*output_cols))
    )
