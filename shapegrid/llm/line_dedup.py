"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapegrid.llm.corpus import lookup_join, row_key, stage, text_checksum
from shapegrid.operators.skew import join_skewed
from shapegrid.runtime import StrategyThresholds, release

BOILERPLATE_RATIO = 0.01

# Estimated broadcast size per site and per boilerplate line.
_SITE_BYTES, _LINE_BYTES = 160, 16


def strip_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    keep_first: bool = False,
    dropped_as: str | None = None,
) -> DataFrame:
    """Return ``docs`` with each host's boilerplate lines removed from ``text``.

    A line is boilerplate for a host if ``(pages containing the line - 1) / total pages`` exceeds
    ``ratio``, regardless of host size. Lines are trimmed before comparison, and blank lines are
    preserved. ``host`` may be an expression such as ``try_parse_url(url, 'HOST')``. With
    ``keep_first``, each line is retained on the lowest-id page that contains it, so no text is lost
    from the corpus entirely. If ``dropped_as`` is given, a column of that name holds the zero-based
    indices of the dropped lines.

    Only line hashes are shuffled, after partial aggregation. A host's boilerplate is bounded by
    ``1 / ratio`` times its average page size, regardless of page count. If the boilerplate of all
    hosts fits within the broadcast threshold, lines are stripped in the scan stage; otherwise, pages
    are matched to their host's boilerplate with a salted join.

    No rows are dropped: a page containing only boilerplate becomes empty, and null and empty texts
    are unchanged. Identical texts within a host, including duplicate rows, count as one page and get
    the same result. Pages with a null host are grouped as one site, and a line repeated within a page
    counts once. A line exactly at the threshold is retained. Null ids sort last, long texts and other
    columns pass through, and empty input produces empty output.
    """
    site_hash = F.xxhash64(F.col(host) if isinstance(host, str) else host).alias("site")
    site_boilerplate = _find_boilerplate_by_site(docs, site_hash, ratio, keep_first)
    keyed_docs = docs.select(site_hash, text_checksum(), F.struct("*").alias("row"))
    estimated_bytes = (
        site_boilerplate.agg(
            F.sum(_SITE_BYTES + _LINE_BYTES * F.size("known").cast("long"))
        ).first()[0]
        or 0
    )
    if estimated_bytes <= StrategyThresholds.of(docs.sparkSession).broadcast_bytes:
        joined = keyed_docs.join(F.broadcast(site_boilerplate), "site", "left")
    else:
        joined = join_skewed(
            keyed_docs, site_boilerplate, ["site"], "row.doc_id, checksum", "left"
        )

    with_lines = joined.withColumn(
        "lines", F.split(F.when(F.col("known").isNotNull(), F.col("row.text")), "\n")
    )
    flagged = with_lines.withColumn(
        "goes", F.transform(_hash_lines(F.col("lines")), _should_drop_line)
    )
    cleaned_text = F.array_join(
        F.zip_with(
            "lines", "goes", lambda line, should_drop: F.when(~should_drop, line)
        ),
        "\n",
    )
    output_row = F.col("row").withField("text", F.coalesce(cleaned_text, "row.text"))
    if dropped_as:
        dropped_indices = F.array_compact(
            F.transform("goes", lambda should_drop, index: F.when(should_drop, index))
        )
        output_row = output_row.withField(
            dropped_as, F.coalesce(dropped_indices, F.array())
        )
    return flagged.select(F.inline(F.array(output_row)))


def _find_boilerplate_by_site(
    docs: DataFrame, site_hash: Column, ratio: float, keep_first: bool
) -> DataFrame:
    """Build a boilerplate lookup table with one row per ``site``.

    ``known`` holds the line hashes in ascending order, ``keeps`` the checksum of the page that retains
    each line (null unless ``keep_first``), and ``strides`` the step sizes for binary search.
    """
    line_hashes = F.array_distinct(
        F.array_compact(_hash_lines(F.split("text", "\n")))
    ).alias("lines")
    grouped_docs = docs.select(site_hash, row_key().alias("key"), line_hashes).groupBy(
        "site", "key.checksum"
    )
    unique_pages = stage(
        grouped_docs.agg(F.min("key").alias("key"), F.first("lines").alias("lines"))
    )

    page_counts = unique_pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    first_page_checksum = (
        F.min("key")["checksum"] if keep_first else F.lit(None).cast("long")
    )
    repeated_lines = (
        unique_pages.select("site", "key", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg((F.count("*") - 1).alias("repeats"), first_page_checksum.alias("keeper"))
        .where("repeats > 0")
    )
    boilerplate = lookup_join(
        repeated_lines, page_counts, ["site"], spread_by="line"
    ).where(F.expr("repeats / site_pages") > ratio)
    lines_by_site = boilerplate.groupBy("site").agg(
        F.sort_array(F.collect_list(F.struct("line", "keeper"))).alias("found")
    )
    strides_expr = "transform(sequence(int(log2(size(found))), 0), power -> shiftleft(1, power)) AS strides"
    site_boilerplate = stage(
        lines_by_site.selectExpr(
            "site", "found.line AS known", "found.keeper AS keeps", strides_expr
        )
    )
    release(unique_pages)
    return site_boilerplate


def _hash_lines(lines: Column) -> Column:
    """Hash each trimmed line, returning null for blank lines."""
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))


def _should_drop_line(line: Column) -> Column:
    """Return whether the line with hash ``line`` should be dropped from the current page.

    Binary-searches the site's boilerplate hashes. A match is dropped unless this page was selected
    to retain it.
    """
    return F.aggregate(
        "strides",
        F.lit(0),
        lambda low, stride: F.when(
            F.get("known", low + stride) <= line, low + stride
        ).otherwise(low),
        lambda low: F.get("known", low).eqNullSafe(line)
        & ~F.get("keeps", low).eqNullSafe(F.col("checksum")),
    )
