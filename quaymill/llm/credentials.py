"""Detect secrets in text and use corpus-wide ownership counts to distinguish live credentials from examples.

Regex patterns generate candidates. A value shared by many unrelated owners is treated as a documentation example or a
well-known hash, however random it looks. A random-looking value confined to its owner is probably live, regardless of
how many repositories contain it. Findings store only hashes of the values.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quaymill.llm.common.batches import split_batches
from quaymill.llm.common.frames import (
    keeps_only_result,
    apply_document_results,
    row_key,
    stored,
)
from quaymill.operators.common.joins import skew_safe_join

# Kinds that are always reported, mapped to (regex, minimum value length). The last capture group is the value.
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
# Fallback for other long key-like strings. Reported only if random-looking, not an example and not in a URL path.
OPAQUE_PATTERN = (r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}={0,2})", 20)
PATTERNS = {**BASE_PATTERNS, "opaque": OPAQUE_PATTERN}
URL_PATH = r"(?:://|www\.)[^\s?#]*"
# Kinds whose format alone indicates a credential. "hex" is excluded because any long number could match it.
CREDENTIAL_KINDS = ("assign", "access")

CANDIDATE_COLUMNS = "kind string, start int, end int, value_start int, value_hash binary, looks_random boolean"
BATCH_BYTES = 2**21
MASK = "[SECRET]"


class Candidate(NamedTuple):
    """A match from ``start`` to ``end`` (exclusive), in code points. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    value_hash: bytes
    looks_random: bool


@dataclass(frozen=True)
class OwnershipRule:
    """The owner and repository column names, and the count thresholds used to classify a value."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10
    live_owners: int = 2

    def verdict(self) -> Column:
        """Classify a value as ``example``, ``live`` or ``unclear``.

        It is an ``example`` if it reaches both example thresholds, and otherwise ``live`` if it looks random and has
        at most ``live_owners`` owners.
        """
        n_owners = F.col("n_owners")
        n_repositories = F.col("n_repositories")
        return (
            F.when(
                (n_owners >= self.example_owners)
                & (n_repositories >= self.example_repositories),
                "example",
            )
            .when((n_owners <= self.live_owners) & F.col("looks_random"), "live")
            .otherwise("unclear")
        )


def looks_random(value: str) -> bool:
    """Return whether a value has enough Shannon entropy and letter/digit transitions to resemble a generated key."""
    entropy = -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    n_transitions = len(re.findall(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])", value))
    return entropy >= 2.75 and n_transitions >= max(2, len(value) / 10)


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each pattern whose value meets the minimum length.

    Opaque matches must also look random and not have the same span as a value that was already yielded.
    """
    seen_spans = set()
    without_urls = (
        re.sub(URL_PATH, lambda url: " " * len(url[0]), text)
        if "://" in text or "www." in text
        else text
    )
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(
            pattern, text if kind in BASE_PATTERNS else without_urls
        ):
            value = match[match.lastindex]
            span = match.span(match.lastindex)
            if len(value) < min_length:
                continue
            is_random = looks_random(value)
            if kind in BASE_PATTERNS or (is_random and span not in seen_spans):
                seen_spans.add(span)
                yield Candidate(
                    kind,
                    *match.span(),
                    span[0],
                    hashlib.sha256(value.encode()).digest()[:16],
                    is_random
                )


@keeps_only_result
def find_secrets(docs: DataFrame, rule: OwnershipRule = OwnershipRule()) -> DataFrame:
    """Scan each text in full and return one row per finding. Secret values are included only as hashes.

    Each row has the document's ``key``, the ``Candidate`` fields, the value's ``n_repositories`` and ``n_owners``
    across ``docs``, and the rule's ``verdict``. Null and empty texts have no findings, and findings from duplicate rows
    are deduplicated. Null owners count as a single owner, and an owner's null repositories as a single repository.
    """
    candidate_schema = StructType.fromDDL(CANDIDATE_COLUMNS)
    matches_type = pa.list_(to_arrow_type(candidate_schema))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            matches = pa.array(
                [list(find_candidates(text)) for text in batch["text"].to_pylist()],
                matches_type,
            )
            parent_rows = batch.drop_columns("text").take(
                matches.value_parent_indices()
            )
            yield parent_rows.append_column("candidate", matches.flatten())

    ownership_columns = [
        F.xxhash64(rule.owner).alias("owner"),
        F.xxhash64(rule.repository).alias("repository"),
    ]
    texts = docs.where(F.col("text").isNotNull()).select(
        row_key(), *ownership_columns, "text"
    )
    scanned = texts.mapInArrow(
        scan_batches,
        StructType(list(texts.drop("text").schema)).add("candidate", candidate_schema),
    )
    candidates = stored(scanned.select("key", "owner", "repository", "candidate.*"))
    ownership_counts = (
        candidates.groupBy("value_hash", "owner")
        .agg(F.count_distinct("repository").alias("repositories"))
        .groupBy("value_hash")
        .agg(
            F.sum("repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )
    return (
        skew_safe_join(
            candidates.drop("owner", "repository").distinct(),
            ownership_counts,
            ["value_hash"],
        )
        .select(
            "key",
            *candidate_schema.names,
            "n_repositories",
            "n_owners",
            rule.verdict().alias("verdict")
        )
        .where(F.col("kind").isin(*BASE_PATTERNS) | (F.col("verdict") != "example"))
    )


def mask_values(text: str, spans: Iterable[tuple[int, int]], mask: str) -> str:
    """Replace each group of overlapping spans in ``text`` with a single ``mask``."""
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame,
    rule: OwnershipRule = OwnershipRule(),
    mask: str = MASK,
    length_column: str = "n_chars",
) -> DataFrame:
    """Mask live values and non-example ``CREDENTIAL_KINDS`` matches in ``text``, preserving all rows and columns.

    Texts are scanned without truncation. If ``length_column`` exists, it is recomputed for redacted rows. All other
    rows are returned unchanged.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                mask_values(text, row_spans, mask) if row_spans else text
                for text, row_spans in rows
            ],
            pa.string(),
        )

    is_credential = F.col("kind").isin(*CREDENTIAL_KINDS) & (
        F.col("verdict") != "example"
    )
    secrets = find_secrets(docs, rule).where(
        is_credential | (F.col("verdict") == "live")
    )
    spans = stored(
        secrets.groupBy("key").agg(
            F.collect_set(F.array("value_start", "end")).alias("spans")
        )
    )

    def mask_rows(df: DataFrame) -> DataFrame:
        masked_text = mask_texts("row.text", "spans")
        masked_row = F.col("row").withField("text", masked_text)
        if length_column in docs.columns:
            masked_row = masked_row.withField(
                length_column,
                F.length(masked_text).cast(docs.schema[length_column].dataType),
            )
        return df.withColumn(
            "row", F.when(F.isnotnull("spans"), masked_row).otherwise(F.col("row"))
        )

    return apply_document_results(docs, spans, mask_rows)
