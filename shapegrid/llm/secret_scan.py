"""Detect credentials and use corpus-wide ownership counts to distinguish live secrets from copied examples."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shapegrid.llm.batches import iter_values
from shapegrid.llm.corpus import salted_join, collect_spans_by_document, stage, texts

# Maps each candidate kind to (pattern, minimum value length). The pattern's only group captures the value.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
    "opaque": (r"([A-Za-z0-9+/_-]{20,}={0,2})", 20),
}
# Kinds reported on a pattern match alone. Opaque strings are reported only if classified as live.
BASE_KINDS = ("assign", "access", "hex")

# Words and character sequences that commonly indicate a placeholder value.
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|placeholder|changeme|redacted|your|xxxx|123456|000000",
    re.IGNORECASE,
)
_MIN_ENTROPY_BITS_PER_CHAR = 3.0

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "rule": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "digest": pa.binary(),
            "looks_live": pa.bool_(),
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    repository: Column | str = "doc_id",
    owner: Column | str = "source",
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Scan documents for secrets and return ``doc_id, spans`` for every row.

    Each span is ``kind, start, end, verdict, repositories, owners`` and covers the full match. Offsets
    are in code points with an exclusive end, and spans are sorted by start, then by ``RULES`` order.
    Values are hashed during the scan, so credentials are never shuffled or stored. The verdict is based
    on the number of distinct repositories and owners per hash, and the first matching case applies:

    - ``example``: at least ``example_owners`` owners, or multiple owners and at least
      ``example_repositories`` repositories;
    - ``placeholder``: the value does not look generated;
    - ``live``: exactly one owner;
    - ``shared``: anything else.

    Null and empty texts have no spans, and long texts are scanned in full. A null owner or repository
    counts as one distinct value. Duplicate rows each get their spans but do not increase the counts.
    Null ids pass through, other columns are ignored, and empty input returns no rows.
    """
    ownership_columns = [
        F.col(column) if isinstance(column, str) else column
        for column in (repository, owner)
    ]
    scanned = stage(
        texts(
            docs,
            F.xxhash64(*ownership_columns).alias("repository"),
            F.xxhash64(ownership_columns[1]).alias("owner"),
        ).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "repository",
            "owner",
            F.arrow_udf(_find_secret_candidates, from_arrow_type(_CANDIDATES_TYPE))(
                "text"
            ).alias("candidates"),
        )
    )
    candidates = scanned.select("row", "repository", "owner", F.inline("candidates"))
    ownership_counts = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest")
        .agg(
            F.count("*").alias("repositories"),
            F.count_distinct("owner").alias("owners"),
        )
    )

    num_owners = F.col("owners")
    num_repositories = F.col("repositories")
    verdict = (
        F.when(
            (num_owners >= example_owners)
            | ((num_owners > 1) & (num_repositories >= example_repositories)),
            "example",
        )
        .when(~F.col("looks_live"), "placeholder")
        .when(num_owners == 1, "live")
        .otherwise("shared")
    )
    findings = (
        salted_join(candidates, ownership_counts, ["digest"], spread_by="row")
        .withColumn("verdict", verdict)
        .where(F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == "live"))
    )
    return collect_spans_by_document(
        scanned, findings, "verdict", "repositories", "owners"
    )


def looks_live(value: str) -> bool:
    """Return whether a value looks generated: high entropy, multiple character classes, and no placeholder marker."""
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    num_char_classes = sum(
        re.search(char_class, value) is not None
        for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return (
        num_char_classes > 1
        and entropy_bits >= _MIN_ENTROPY_BITS_PER_CHAR * len(value)
        and not _PLACEHOLDER.search(value)
    )


def _looks_random(value: str) -> bool:
    """Return whether character classes alternate as often as in a random string, which excludes names and paths."""
    return (
        5 * len(re.findall("[a-z]+|[A-Z]+|[0-9]+", value)) >= 2 * len(value)
        and not value.isalpha()
    )


def _find_secret_candidates(column: pa.Array) -> pa.Array:
    """Return the candidate secrets in each text. A single-pass regex prefilter skips texts that match no rule."""
    has_match = pc.match_substring_regex(
        column, "|".join(pattern for pattern, _ in RULES.values())
    )
    candidates = [
        list(_iter_rule_matches(text)) if text else []
        for text in iter_values(pc.if_else(has_match, column, ""))
    ]
    return pa.array(candidates, _CANDIDATES_TYPE)


def _iter_rule_matches(text: str) -> Iterator[tuple]:
    matched_mask = bytearray(len(text))
    for rule_index, (kind, (pattern, min_length)) in enumerate(RULES.items()):
        for match in re.finditer(pattern, text, re.ASCII):
            (start, end), value = match.span(), match[1]
            if len(value) < min_length or (
                kind == "opaque"
                and (any(matched_mask[start:end]) or not _looks_random(value))
            ):
                continue
            matched_mask[start:end] = b"\1" * (end - start)
            yield start, rule_index, end, kind, hashlib.sha256(value.encode()).digest()[
                :16
            ], looks_live(value)
