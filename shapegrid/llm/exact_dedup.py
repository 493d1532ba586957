"""Sort-based exact deduplication on the full text, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapegrid.llm.corpus import skew_threshold, stage, texts
from shapegrid.operators.skew import find_skewed_keys, with_slice_counts
from shapegrid.runtime import broadcast_if_small, get_parallelism

# Length of the text prefix used for range partitioning. Spark collects sampled keys on the driver, so keep it short.
SPLITTER_BYTES = 32


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase the text, and trim and collapse its whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def mark_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return ``doc_id, text, keep_id, group_size, kept`` for every row, where ``text`` is normalised.

    Rows are range partitioned on the normalised bytes and sorted, spilling to disk if needed, and each
    text is compared in full with the previous one. ``keep`` selects which id each duplicate group retains.
    Texts with the same prefix are ordered by checksum, so a common header cannot skew a partition;
    the checksum never determines equality. A text with too many duplicates for one partition is
    salted across several, and the partial groups are then merged using the same comparison.

    Null texts are treated as empty, and empty texts form one group. Texts of any length are compared in
    full. Exactly one row per group is marked ``kept``, even among identical rows, which all count towards
    ``group_size``. A null id is retained only if its group has no non-null id. Other columns are ignored,
    and empty input produces empty output.
    """
    id_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep](
        "doc_id"
    )
    content = (
        F.coalesce(normalize(F.col("text")), F.lit("")) if normalize else F.col("text")
    )
    rows = texts(docs).select(
        "doc_id", content.cast("binary").alias("content"), F.lit(1).alias("group_size")
    )
    rows = rows.withColumns(
        {
            "lead": F.substring("content", 1, SPLITTER_BYTES),
            "checksum": F.xxhash64("content"),
        }
    )

    skewed_keys_df = find_skewed_keys(rows, ["checksum"], skew_threshold(rows))
    partition_cols = ["lead", "checksum"]
    if skewed_keys_df is not None:
        rows = _salt_skewed_texts(rows, skewed_keys_df)
        partition_cols = [*partition_cols, "slice"]
    runs = _group_duplicate_runs(
        rows.repartitionByRange(get_parallelism(docs.sparkSession), *partition_cols),
        partition_cols,
        id_order,
    )
    if skewed_keys_df is not None:
        runs = _merge_slices(runs, id_order)
    return runs.select(
        "doc_id",
        F.col("content").cast("string").alias("text"),
        "keep_id",
        "group_size",
        "kept",
    )


def _salt_skewed_texts(rows: DataFrame, skewed_keys_df: DataFrame | None) -> DataFrame:
    """Add the number of salt buckets for each text (``slices``) and a salt for each row (``slice``).

    Duplicates may also share an id, so the salt comes from row position. This is nondeterministic, so it is staged.
    """
    rows = with_slice_counts(rows, skewed_keys_df, ["checksum"]).withColumn(
        "slice", F.lit(0)
    )
    salted_df = rows.where("slices > 1").withColumn(
        "slice", F.pmod(F.hash(F.monotonically_increasing_id()), "slices")
    )
    return rows.where("slices = 1").unionByName(stage(salted_df))


def _group_duplicate_runs(
    rows: DataFrame, within: list[str], id_order: Column
) -> DataFrame:
    """Sort by content, start a new ``run`` wherever it changes, and compute each run's ``keep_id`` and ``group_size``."""
    content_window = Window.partitionBy(*within).orderBy("content", id_order)
    flagged_df = rows.withColumn(
        "kept", ~F.lag("content").over(content_window).eqNullSafe(F.col("content"))
    )
    numbered_df = flagged_df.withColumn(
        "run",
        F.count_if("kept").over(
            content_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    run_window = Window.partitionBy(*within, "run")
    keep_id = F.max(F.when(F.col("kept"), F.col("doc_id")))
    return numbered_df.withColumns(
        {
            "keep_id": keep_id.over(run_window),
            "group_size": F.sum("group_size").over(run_window),
        }
    )


def _merge_slices(runs: DataFrame, id_order: Column) -> DataFrame:
    """Merge the runs that salting split across partitions, by comparing the first row of each."""
    runs = runs.withColumn("part", F.struct("checksum", "slice", "run"))
    representatives_df = _group_duplicate_runs(
        runs.where("slices > 1 AND kept"), ["lead", "checksum"], id_order
    )
    merged_df = broadcast_if_small(
        representatives_df.select(
            "part", F.struct("keep_id", "group_size", "kept").alias("whole")
        ),
        128,
    )
    is_unsalted = F.col("whole").isNull()
    return runs.join(merged_df, "part", "left").withColumns(
        {
            "keep_id": F.when(is_unsalted, F.col("keep_id")).otherwise(
                F.col("whole.keep_id")
            ),
            "group_size": F.coalesce("whole.group_size", "group_size"),
            "kept": F.col("kept") & (is_unsalted | F.col("whole.kept")),
        }
    )
