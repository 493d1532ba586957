"""Identifier discovery by bootstrapping context patterns from seeds, using only built-in Spark functions.

Texts are split into tokens and punctuation. Each token matches three *patterns*: its left neighbour,
its two left neighbours, and its neighbours on both sides, such as ``call _ today``.
Patterns and distinct tokens, the *instances*, form a bipartite graph. It is expanded from the seeds only
through patterns that could become trusted, so the contexts of ordinary words are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.llm.corpus import (
    KEY_BYTES,
    skew_threshold,
    salted_join,
    lookup_join,
    stage,
)
from shapegrid.operators.membership import split_by_keys
from shapegrid.operators.skew import find_skewed_keys, join_salted
from shapegrid.runtime import release, create_local_df

# A token is a phone number, or word characters joined by single punctuation marks or by spaces between digits.
_WORD = r"[\p{L}\p{M}\w@]"
_TOKEN = rf"{_WORD}++(?:(?:[./+%-]|(?<=[0-9])\x20(?=[0-9])){_WORD}++)*+|\+[0-9][\x20().0-9-]+[0-9]"
_LEXEME = rf"{_TOKEN}|\S"


def discover_identifiers(
    rows: DataFrame, seeds: DataFrame, min_confidence: float, min_match_rate: float
) -> DataFrame | None:
    """Return ``key, start, end, confidence`` for mentions of discovered identifiers, or None if there are none.

    ``rows`` has ``key, text``. ``seeds`` has the text's ``key`` and the ``instance`` hash of each rule-based match.

    Any token that matches a trusted pattern is discovered. If at least ``min_match_rate`` of its mentions match
    trusted patterns it is *distinctive*, unlike an ordinary word that matches by chance. All its mentions are then
    included, and it adds support to their patterns. Confidence never decreases, so no iteration limit is
    needed: the loop converges once no new instance becomes distinctive.
    """
    seed_instances = stage(seeds.select("instance").distinct())
    seed_rows, _ = split_by_keys(rows, seeds.select("key").distinct(), KEY_BYTES)
    graph = _PatternGraph(rows, min_confidence)
    seed_mentions = _find_mentions(seed_instances, seed_rows)
    mentions = seed_mentions.limit(0)
    distinctive = seed_instances.limit(0)
    n_distinctive = 0
    while graph.extend(
        seed_mentions.unionByName(
            lookup_join(mentions, distinctive, ["instance"], "key")
        )
    ):
        trusted_patterns, discovered = score_graph(
            graph.edges, seed_instances, distinctive, min_confidence
        )
        if discovered.isEmpty():
            break
        new_instances = stage(
            discovered.select("instance").subtract(
                mentions.select("instance").distinct()
            )
        )
        mentions = (
            mentions
            if new_instances.isEmpty()
            else mentions.union(_find_mentions(new_instances, rows))
        )

        mention_patterns = salted_join(
            _explode_patterns(mentions), trusted_patterns, ["pattern"], "key", "left"
        )
        match_flags = stage(
            mention_patterns.groupBy("key", "index", "instance").agg(
                F.expr("count(confidence) > 0 AS in_slot")
            )
        )
        distinctive_flags = match_flags.groupBy("instance").agg(
            (F.avg(F.col("in_slot").cast("int")) >= min_match_rate).alias("spreads")
        )
        classified = stage(discovered.join(distinctive_flags, "instance"))
        distinctive = classified.where("spreads").select("instance")
        if n_distinctive == (n_distinctive := distinctive.count()):
            return _with_offsets(
                lookup_join(match_flags, classified, ["instance"], "key").where(
                    "in_slot OR spreads"
                ),
                rows,
            )
    return None


def score_graph(
    edges: DataFrame, seeds: DataFrame, distinctive: DataFrame, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Return ``pattern, confidence`` for trusted patterns and ``instance, confidence`` for their non-seed instances.

    A pattern's confidence is the summed confidence of its seeds (1 each) and distinctive instances, divided by
    its instance count plus one, which discounts rare patterns. Patterns that reach ``min_confidence`` are
    trusted and count as independent evidence for their instances (noisy-OR). Both steps repeat until no score rises.
    """
    labels = seeds.withColumn("is_seed", F.lit(True)).union(
        distinctive.withColumn("is_seed", F.lit(False))
    )
    labelled_edges = stage(salted_join(edges, labels, ["instance"], "pattern", "left"))
    pattern_counts = labelled_edges.groupBy("pattern").agg(
        F.count("*").alias("size"), F.count_if("is_seed").alias("seeds")
    )
    non_seed_edges = labelled_edges.where("is_seed IS NOT TRUE")
    threshold = skew_threshold(labelled_edges)
    skewed_keys = {
        name: find_skewed_keys(non_seed_edges, [name], threshold, "salts")
        for name in ("pattern", "instance")
    }

    instance_scores = non_seed_edges.select(
        "instance", F.lit(0.0).alias("confidence")
    ).limit(0)
    total_confidence = 0
    while True:
        supporting_edges = join_salted(
            non_seed_edges.where("NOT is_seed"),
            instance_scores,
            ["instance"],
            "pattern",
            skewed_keys["instance"],
        )
        support = supporting_edges.groupBy("pattern").agg(
            _exact_confidence_sum().alias("support")
        )
        pattern_confidence = F.round(
            (F.col("seeds") + F.zeroifnull("support")) / (F.col("size") + 1), 6
        ).alias("confidence")
        pattern_scores = pattern_counts.join(support, "pattern", "left").select(
            "pattern", pattern_confidence
        )
        trusted_patterns = stage(
            pattern_scores.where(F.col("confidence") >= min_confidence)
        )

        trusted_edges = join_salted(
            non_seed_edges,
            trusted_patterns,
            ["pattern"],
            "instance",
            skewed_keys["pattern"],
        )
        instance_confidence = F.round(1 - F.product(1 - F.col("confidence")), 6).alias(
            "confidence"
        )
        previous_scores = instance_scores
        instance_scores = stage(
            trusted_edges.groupBy("instance").agg(instance_confidence)
        )
        if distinctive.isEmpty() or total_confidence >= (
            total_confidence := instance_scores.agg(_exact_confidence_sum()).first()[0]
        ):
            return trusted_patterns, instance_scores
        release(previous_scores, trusted_patterns)


class _PatternGraph:
    """Pattern-to-instance ``edges`` for candidate patterns, and lower bounds on the instance counts of pruned ones."""

    def __init__(self, rows: DataFrame, min_confidence: float) -> None:
        self._rows = rows
        self._min_confidence = min_confidence
        self._bounds = create_local_df(
            rows.sparkSession, [], "pattern bigint, at_least bigint"
        )
        self.edges = create_local_df(
            rows.sparkSession, [], "pattern bigint, instance bigint"
        )

    def extend(self, mentions: DataFrame) -> bool:
        """Add edges for patterns that ``mentions`` could make trusted, and return whether the graph has any edges."""
        support = (
            _explode_patterns(mentions)
            .dropna()
            .groupBy("pattern")
            .agg(F.countDistinct("instance").alias("known"))
        )
        new_patterns = support.join(
            self.edges.select("pattern").distinct(), "pattern", "left_anti"
        )
        if not (candidates := self._hopeful(new_patterns)).isEmpty():
            self._bounds = self._bounds.union(stage(self._count_instances(candidates)))
            if not (candidates := self._hopeful(candidates)).isEmpty():
                self.edges = self.edges.union(
                    stage(
                        self._filling(candidates)
                        .select("pattern", "instance")
                        .distinct()
                    )
                )
        return not self.edges.isEmpty()

    def _hopeful(self, patterns: DataFrame) -> DataFrame:
        """Keep patterns that, given the current bounds, could be trusted if all ``known`` instances were seeds."""
        lower_bounds = self._bounds.groupBy("pattern").agg(
            F.max("at_least").alias("at_least")
        )
        max_confidence = F.round(
            F.col("known") / (F.greatest("known", "at_least") + 1), 6
        )
        return stage(
            patterns.join(lower_bounds, "pattern", "left")
            .where(max_confidence >= self._min_confidence)
            .drop("at_least")
        )

    def _count_instances(self, patterns: DataFrame) -> DataFrame:
        """Return ``pattern, at_least``, a lower bound on each pattern's distinct instance count.

        The bound is the number of set bits in a bitmap of its instances, sized just large enough to prune it.
        """
        bit = F.pmod(
            "instance", F.ceil(4 * F.col("known") / self._min_confidence) + 64
        ).alias("bit")
        bitmap_words = (
            self._filling(patterns)
            .select("pattern", bit)
            .groupBy("pattern", F.expr("bit div 64"))
        )
        bit_counts = bitmap_words.agg(
            F.expr("bit_count(bit_or(shiftleft(1L, int(bit % 64)))) AS bits")
        )
        return bit_counts.groupBy("pattern").agg(F.sum("bits").alias("at_least"))

    def _filling(self, patterns: DataFrame) -> DataFrame:
        """Match ``patterns`` against the texts, returning one row per token and matching pattern."""
        token_patterns = _explode_patterns(_extract_tokens(self._rows)).select(
            "pattern", "instance"
        )
        return lookup_join(
            token_patterns, patterns, ["pattern"], spread_by="instance", distinct=True
        )


def _extract_tokens(rows: DataFrame) -> DataFrame:
    """Return ``key, index, instance, patterns`` per token. Patterns ignore case, and the token at index 0 has none."""
    lexemes = rows.select(
        "key", F.regexp_extract_all("text", F.lit(_LEXEME), 0).alias("lexemes")
    )
    hashed = lexemes.withColumn(
        "words", F.transform("lexemes", lambda lexeme: F.xxhash64(F.lower(lexeme)))
    )
    exploded = hashed.select(
        "key", "words", F.posexplode_outer("lexemes").alias("index", "lexeme")
    )
    second_left, left, right = (
        F.get("words", F.col("index") + offset) for offset in (-2, -1, 1)
    )
    contexts = [left], [second_left, left], [left, right]
    patterns = F.array(
        *(
            F.xxhash64(F.lit(pattern_type), *context)
            for pattern_type, context in enumerate(contexts)
        )
    )
    return exploded.where(
        (F.length("lexeme") > 1) | F.col("lexeme").rlike(_WORD)
    ).select(
        "key",
        "index",
        F.xxhash64("lexeme").alias("instance"),
        F.when(F.col("index") > 0, patterns).alias("patterns"),
    )


def _explode_patterns(mentions: DataFrame) -> DataFrame:
    return mentions.select(
        "key", "index", "instance", F.explode_outer("patterns").alias("pattern")
    )


def _find_mentions(instances: DataFrame, rows: DataFrame) -> DataFrame:
    return stage(
        lookup_join(_extract_tokens(rows), instances, ["instance"], spread_by="key")
    )


def _exact_confidence_sum() -> Column:
    """Sum confidences as decimals so that the result does not depend on row order."""
    return F.sum(F.col("confidence").cast("decimal(18, 6)")).cast("double")


def _with_offsets(mentions: DataFrame, rows: DataFrame) -> DataFrame:
    """Convert token indices to character offsets using a running sum of the distances between a text's mentions."""
    mentions_by_key = stage(
        mentions.groupBy("key").agg(
            F.expr("sort_array(collect_list(struct(index, confidence))) AS marks")
        )
    )
    matched_rows, _ = split_by_keys(rows, mentions_by_key.select("key"), KEY_BYTES)
    lexemes_with_whitespace = F.regexp_extract_all(
        "text", F.lit(rf"\G\s*+(?:{_LEXEME})"), 0
    ).alias("parts")
    start_index_sql = "coalesce(get(marks, n - 1).index + 1, 0)"
    offset_deltas_sql = rf"""inline(transform(marks, (mark, n) -> struct(
        mark.index AS index, mark.confidence AS confidence,
        length(array_join(slice(parts, {start_index_sql} + 1, mark.index + 1 - {start_index_sql}), '')) AS advance,
        length(regexp_replace(parts[mark.index], r'^\s+', '')) AS length)))"""
    return (
        matched_rows.distinct()
        .join(mentions_by_key, "key")
        .select("key", "marks", lexemes_with_whitespace)
        .selectExpr("key", offset_deltas_sql)
        .selectExpr(
            "*", "int(sum(advance) OVER (PARTITION BY key ORDER BY index)) AS end"
        )
        .selectExpr("key", "end - length AS start", "end", "confidence")
    )
