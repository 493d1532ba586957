"""Preprocessing pipeline that turns a raw ``documents`` table into token ids for training.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages but the last preserve their input columns, including any extra ones. Every stage processes
the full text, accepts null ids, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.llm.corpus import spread, stage
from shapegrid.llm.decontamination import drop_contaminated
from shapegrid.llm.jobs import read_table, tokenize
from shapegrid.llm.language_id import fit_language_model, filter_by_language
from shapegrid.llm.line_dedup import strip_boilerplate
from shapegrid.llm.simhash import drop_near_duplicates
from shapegrid.runtime import log, release

# Low enough to keep a document that is half in known languages and half in an unknown script.
MIN_LANGUAGE_SCORE = 0.4


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in the corpus's labelled languages, including mixed-language documents.

    A null label only excludes a document from fitting the language model. Texts that are null, have no
    letters or use an unknown script are dropped. Duplicate rows are kept or dropped together. If no
    document has a label, languages cannot be scored, so all rows are kept and a warning is logged.
    """
    model = fit_language_model(docs)
    if not model.languages:
        log.warning(
            "no document has a language label, so none is rejected for its language"
        )
        return docs
    return filter_by_language(docs, model, MIN_LANGUAGE_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip boilerplate lines repeated across many pages of a source, and recompute ``n_chars``.

    Each line is kept on the first page that contains it, so even a text whose near-duplicates dominate
    a source reaches the next stage intact. All rows are kept, including duplicate and emptied ones.
    Null sources are treated as a single source, and null texts stay null.
    """
    stripped_df = strip_boilerplate(docs, host="source", keep_first=True)
    return stripped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_contaminated_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate group and one copy of identical rows.

    Null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote the ``benchmark`` table, and all their duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids, with checksums of the ids and decoded text. Null and empty texts have no tokens."""
    return tokenize(docs)


STAGES = [
    ("language_id", filter_language),
    ("line_dedup", remove_near_duplicates),
    ("simhash_near_dedup", remove_contaminated_docs),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = spread(read_table(spark, sf_dir))
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir))
        release(previous_docs)
    return docs
