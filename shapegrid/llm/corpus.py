"""Shared Spark helpers for the text operators: row keys, staging, skew-aware joins and stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.operators.membership import split_by_keys
from shapegrid.operators.skew import find_skewed_keys, join_salted
from shapegrid.runtime import (
    StrategyThresholds,
    broadcast_rows,
    collect_if_small,
    get_parallelism,
    override_conf,
    write_and_read,
)

# All row keys use the same type as stored keys. A mismatch would add a cast to the join and cause an extra shuffle.
KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, checksum: bigint>"
# Estimated size of one row key in a broadcast.
KEY_BYTES = 96


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_checksum() -> Column:
    return F.xxhash64(text_or_empty()).alias("checksum")


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols``, to avoid name collisions with an operator's columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def row_key(*extra_cols: Column) -> Column:
    """Build a join key that identifies a row even if its id is null or shared with a different text.

    Keys sort by id, with null ids last.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull(), doc_id, F.xxhash64(text_or_empty(), *extra_cols)
    ).cast(KEY_TYPE)


def with_row_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its ``key``. Use ``select("row.*")`` to restore the columns."""
    return docs.select(row_key(*extra_cols).alias("key"), F.struct("*").alias("row"))


def stage(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result to shared storage and clean up its shuffle files.

    Downstream steps can then survive executor loss, and local disks only hold data for one step at a time.
    """
    with override_conf(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        return write_and_read(df)


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a stored table if it has too few partitions for the available cores.

    Parquet splits only at row group boundaries. If over half the cores would be idle on every scan,
    the table is repartitioned and staged once; otherwise it is returned unchanged.
    """
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if (
        2 * len(docs.inputFiles()) >= num_cores
        or 2 * docs.select(F.spark_partition_id()).distinct().count() >= num_cores
    ):
        return docs
    return stage(docs.repartition(num_cores))


def skew_threshold(df: DataFrame) -> int:
    """Return the row count above which a key is skewed: the average rows per task, capped at ``task_rows``."""
    spark = df.sparkSession
    return max(
        1,
        min(
            df.count() // get_parallelism(spark), StrategyThresholds.of(spark).task_rows
        ),
    )


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join two DataFrames, salting the keys that are skewed in ``large_df``, which should be cheap to scan."""
    return join_salted(
        large_df,
        small_df,
        on,
        spread_by,
        find_skewed_keys(large_df, on, skew_threshold(large_df), "salts"),
        how,
    )


def lookup_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    distinct: bool = False,
) -> DataFrame:
    """Inner join to a narrow lookup table, scanning ``large_df`` only once.

    ``lookup_df`` is broadcast if it fits the budget. Otherwise ``large_df`` is prefiltered by the lookup
    keys, deduplicated if ``distinct`` is set, and passed to a salted join.
    """
    lookup_rows = collect_if_small(lookup_df, row_bytes=128)
    if lookup_rows is not None:
        return large_df.join(broadcast_rows(lookup_rows, lookup_df), list(on))
    candidates_df, _ = split_by_keys(large_df, lookup_df.select(*on), row_bytes=64)
    return salted_join(
        stage(candidates_df.distinct() if distinct else candidates_df),
        lookup_df,
        on,
        spread_by,
    )


def collect_spans_by_document(
    docs: DataFrame, spans_df: DataFrame, *extra_fields: str
) -> DataFrame:
    """Return ``doc_id, spans`` for each ``row`` id, with spans sorted by ``start`` and then ``rule``."""
    span = F.struct("kind", "start", "end", *extra_fields).alias("span")
    grouped_df = spans_df.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "rule", span))).alias("found")
    )
    return docs.join(grouped_df, "row", "left").select(
        "doc_id", F.coalesce("found.span", F.array()).alias("spans")
    )


def balanced_sample(docs: DataFrame, labels_df: DataFrame, max_docs: int) -> DataFrame:
    """Return a staged ``checksum, text, label`` sample of up to ``max_docs`` full texts, with an equal quota per label.

    ``labels_df`` pairs each ``label`` with a :func:`text_checksum`. Sampling by checksum makes the result
    independent of row order and partitioning, and counts duplicate texts only once.
    """
    distinct_df = stage(labels_df.select("label", "checksum").distinct())
    label_stats_df = distinct_df.groupBy("label").agg(
        F.count("*").alias("count"), F.min("checksum").alias("lowest")
    )
    label_stats = label_stats_df.limit(max_docs + 1).toArrow()
    if label_stats.num_rows > max_docs:
        raise ValueError(
            "there are too many different labels to learn them from a sample"
        )
    label_quota = max_docs // max(label_stats.num_rows, 1)
    # Checksums are uniformly distributed, so a text's rank within its label can be estimated without a sort.
    approx_rank = (
        (F.col("checksum").cast("double") - F.col("lowest")) / 2.0**64 * F.col("count")
    )
    candidates_df = distinct_df.join(
        broadcast_rows(label_stats, label_stats_df), "label"
    ).where(approx_rank < label_quota)
    sample_df = (
        candidates_df.orderBy(approx_rank, "label")
        .limit(max_docs)
        .select("checksum", "label")
    )
    texts_df = docs.select(text_checksum(), text_or_empty().alias("text"))
    return stage(
        texts_df.join(
            broadcast_rows(sample_df.toArrow(), sample_df), "checksum"
        ).distinct()
    )
