"""Predefined jobs that each apply one operator to the ``documents`` table in a directory of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.llm import bpe
from shapegrid.llm.alignment import align_tokens, score_alignments
from shapegrid.llm.corpus import stage, text_or_empty
from shapegrid.llm.decontamination import flag_contaminated
from shapegrid.llm.exact_dedup import mark_exact_duplicates
from shapegrid.llm.language_id import fit_language_model
from shapegrid.llm.line_dedup import strip_boilerplate
from shapegrid.llm.periodic_runs import collapse_runs
from shapegrid.llm.personal_data import SEED_KINDS, find_personal_data
from shapegrid.llm.repeats import remove_repeats
from shapegrid.llm.secret_scan import BASE_KINDS, scan_secrets
from shapegrid.llm.sharding import NUM_SHARDS, assign_shard, write_shards
from shapegrid.llm.simhash import group_near_duplicates
from shapegrid.llm.token_streams import TokenizerFile
from shapegrid.llm.toxicity import fit_toxicity_model
from shapegrid.runtime import new_run_dir, override_conf

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Keep Arrow batches small: each batch sent to Python is buffered twice off-heap and once more in the worker.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans and counts by verdict, using ``source`` as the document owner."""
    secrets_df = scan_secrets(
        read_table(spark, data_dir), repository="doc_id", owner="source"
    )
    verdict_counts = [
        _count("verdict", verdict)
        for verdict in ("live", "shared", "example", "placeholder")
    ]
    return secrets_df.select("doc_id", *_span_summary(BASE_KINDS), *verdict_counts)


def report_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ``benchmark`` items matched in each document and the minimum edit distance."""
    flagged_df = flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_min("matches.distance").alias("min_distance"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
    )


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return tokenize(read_table(spark, data_dir), tokenizer_dir).drop("token_ids")


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return the :func:`compute_token_digests` columns plus the packed token ids.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer = bpe.WordBpe(_tokenizer_path(tokenizer_dir, TOKENIZER_FILE))
    return bpe.encode(docs, tokenizer, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication: the largest id among those with identical text."""
    marked_df = mark_exact_duplicates(read_table(spark, data_dir), keep="largest")
    return marked_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2("text", 256).alias("text_sha256"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to measure accuracy."""
    docs = read_table(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    model = fit_language_model(docs.where(~is_held_out))
    scored_df = docs.select(
        "doc_id",
        is_held_out.eqNullSafe(True).alias("held_out"),
        model.identify().alias("guess"),
    )
    return scored_df.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a fifth of ``labels`` out of training to measure accuracy."""
    docs = read_table(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id",
        is_held_out.eqNullSafe(True).alias("held_out"),
        model.score().alias("score"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def report_boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text with its source's boilerplate removed, and the number of dropped lines."""
    docs = read_table(spark, data_dir).select("doc_id", "source", "text")
    stripped_df = strip_boilerplate(docs, host="source", dropped_as="dropped")
    return stripped_df.select(
        "doc_id", "source", F.size("dropped").cast("long").alias("n_dropped"), "text"
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data (PII) spans, detected by rule or from context."""
    pii_df = find_personal_data(read_table(spark, data_dir))
    return pii_df.select(
        "doc_id", *_span_summary(SEED_KINDS), _count("kind", "context")
    )


def report_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier passage, and a checksum of the remaining text.

    Each maximal repeat forms a group, attributed to the document where it first occurs. A document's row
    includes its group count, those groups' occurrences across the corpus, and its longest group.
    """
    return remove_repeats(read_table(spark, data_dir), with_groups=True).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.zeroifnull("groups.count").alias("n_groups"),
        F.zeroifnull("groups.occurrences").alias("group_occurrences"),
        F.col("groups.longest.start").alias("longest_group_start"),
        F.col("groups.longest.length").alias("longest_group_length"),
        F.col("groups.longest.occurrences").alias("longest_group_occurrences"),
    )


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and checksums of all runs and the collapsed text.

    Ties for the longest run break by earliest start, then shortest period. Its columns are null if there are no runs.
    """
    sortable_runs = F.transform(
        "runs", lambda run: F.struct((-run.length).alias("shortness"), run.alias("run"))
    )
    formatted_runs = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    return (
        collapse_runs(docs)
        .withColumn("longest", F.array_min(sortable_runs)["run"])
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(formatted_runs, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
            "n_words",
            "n_dropped",
        )
    )


def write_shards_with_manifest(
    spark: SparkSession, data_dir: str, out: str | None = None, shards: int = NUM_SHARDS
) -> DataFrame:
    """Write the documents to shards by id and return a manifest of the files' contents.

    ``grown_shard`` is a document's shard if one more shard were added. ``size`` is its byte length plus one
    for a separator. ``out`` defaults to a new run directory under the shared directory.
    """
    written_df = write_shards(
        read_table(spark, data_dir), out or new_run_dir(spark, "shards"), shards
    )
    return written_df.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard("doc_id", shards + 1).alias("grown_shard"),
    )


def report_tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how typical the alignments are."""
    byte_bpe, piece_bpe = (
        TokenizerFile.read(_tokenizer_path(tokenizer_dir, name))
        for name in ALIGNED_TOKENIZER_FILES
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    with override_conf(spark, _SMALL_BATCH_CONF):
        scored_df = score_alignments(
            align_tokens(read_table(spark, data_dir), byte_bpe, piece_bpe)
        )
        return stage(scored_df.withColumn("groups_sha256", digest).drop("groups"))


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _count(field: str, value: str) -> Column:
    return (
        F.size(F.filter("spans", lambda span: span[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )


def _span_summary(base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a checksum of the spans of those kinds, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    base_spans = F.filter("spans", lambda span: span["kind"].isin(*base_kinds))
    counts = [_count("kind", kind) for kind in base_kinds]
    return [
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
