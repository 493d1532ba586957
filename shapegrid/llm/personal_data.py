"""Personal data (PII) detection using regex rules and context patterns bootstrapped from their matches.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapegrid.llm.bootstrapping import discover_identifiers
from shapegrid.llm.corpus import (
    lookup_join,
    row_key,
    collect_spans_by_document,
    stage,
    texts,
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "")
    weighted_digits = F.transform(
        reversed_digits, lambda digit, index: digit.cast("int") * (1 + index % 2)
    )
    checksum = F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n),
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class DetectionRule:
    """A regex with a prefilter and a validator.

    Every match contains a character from the class ``needs`` and must pass ``accepts`` to be reported.
    """

    pattern: str
    needs: str
    accepts: Callable[[Column], Column]


# Possessive quantifiers and start guards keep matching linear-time and avoid stack growth on long runs.
RULES = {
    "email": DetectionRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": DetectionRule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "0-9", _is_valid_ip_address
    ),
    "card": DetectionRule(r"[0-9](?:[\x20-]?[0-9])++", "0-9", _is_valid_card_number),
    "phone": DetectionRule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}
SEED_KINDS = tuple(RULES)


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.8, min_share: float = 0.05
) -> DataFrame:
    """Detect PII and return ``doc_id, spans`` for every row; each span is ``kind, start, end, confidence``.

    Email addresses, IP addresses, card numbers and phone numbers are matched by rule, with confidence 1.
    They seed :func:`~shapegrid.llm.bootstrapping.discover_identifiers`, whose matches become spans of kind
    ``context``. Offsets are in code points and end-exclusive. Spans are sorted by start, then ``RULES`` order.

    Null and empty texts have no spans, and long texts are scanned in full. Duplicate rows each get their
    spans but add no weight to a pattern. Null ids pass through, other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < min_confidence <= 1:
        raise ValueError("min_confidence must be above 0 and at most 1")
    texts_df = texts(docs, row_key().alias("key"))
    matches_df = stage(_find_rule_matches(texts_df))
    seeds_df = stage(_locate(matches_df))
    spans_df = seeds_df.drop("instance").withColumn("confidence", F.lit(1.0))
    if (
        discovered_df := discover_identifiers(
            texts_df.drop("doc_id"), seeds_df, min_confidence, min_share
        )
    ) is not None:
        context_df = lookup_join(
            matches_df.select("key", "row"),
            stage(discovered_df),
            ["key"],
            spread_by="row",
        )
        spans_df = spans_df.unionByName(
            context_df.withColumns(
                {"rule": F.lit(len(RULES)), "kind": F.lit("context")}
            )
        )
    return collect_spans_by_document(matches_df, spans_df, "confidence")


def _find_rule_matches(df: DataFrame) -> DataFrame:
    """Return ``row, key, doc_id, matches``, listing every rule match and the length of the gap before it."""
    prefilter_chars = F.array_join(
        F.regexp_extract_all("text", F.lit("[0-9@+]+"), 0), ""
    )
    df = df.withColumn("marks", prefilter_chars)
    for kind, rule in RULES.items():
        text = F.when(F.col("marks").rlike(f"[{rule.needs}]"), F.col("text")).otherwise(
            ""
        )
        df = df.withColumn(kind, F.regexp_extract_all(text, F.lit(rule.pattern), 0))
        df = df.withColumn(
            f"{kind}_gaps", F.when(F.size(kind) > 0, F.split("text", rule.pattern))
        )
    matches = F.concat(
        *(_build_match_structs(rule_idx, kind) for rule_idx, kind in enumerate(RULES))
    )
    return df.select(
        F.monotonically_increasing_id().alias("row"),
        "key",
        "doc_id",
        matches.alias("matches"),
    )


def _build_match_structs(rule_idx: int, kind: str) -> Column:
    gaps = F.slice(F.coalesce(f"{kind}_gaps", F.array()), 1, F.size(kind))
    return F.zip_with(
        kind,
        gaps,
        lambda value, gap: F.struct(
            F.lit(rule_idx).alias("rule"),
            F.lit(kind).alias("kind"),
            F.length(gap).alias("skipped"),
            F.length(value).alias("length"),
            RULES[kind].accepts(value).alias("accepted"),
            F.xxhash64(value).alias("instance"),
        ),
    )


def _locate(matches_df: DataFrame) -> DataFrame:
    """Return the validated matches with their start and end offsets."""
    cumulative_window = (
        Window.partitionBy("row", "rule")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        matches_df.select("row", "key", F.posexplode("matches").alias("index", "match"))
        .select("row", "key", "index", "match.*")
        .withColumn(
            "end",
            F.sum(F.col("skipped") + F.col("length"))
            .over(cumulative_window)
            .cast("int"),
        )
        .where("accepted")
        .select(
            "row",
            "key",
            "rule",
            "kind",
            (F.col("end") - F.col("length")).alias("start"),
            "end",
            "instance",
        )
    )
