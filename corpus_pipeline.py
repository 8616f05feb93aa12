"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, pseudonymize and encode.

Each stage consumes the output of the previous one. All but the last preserve the input columns, whatever their names;
the last adds its own, overwriting any with the same name. Texts are never truncated, every column is nullable, and an
empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from crosswind.llm.decontamination import remove_contaminated
from crosswind.llm.near_duplicates import SimilarityConfig, remove_near_duplicates
from crosswind.llm.pieces import encode_pieces
from crosswind.llm.pseudonyms import pseudonymize
from crosswind.llm.quality import fit_quality_classifier, remove_low_quality_documents
from crosswind.llm.queries import (
    PIECE_MODEL,
    read_corpus_table,
    document_site_columns,
    get_pseudonym_secret,
)
from crosswind.llm.tasks import apply_text_step
from crosswind.llm.word_cache import resolve_tokenizer_path
from crosswind.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely junk or toxic, or have no words. Duplicate rows are kept or dropped together."""
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return remove_low_quality_documents(docs, classifier, *document_site_columns())


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Rows with no words or no id belong to no cluster and are kept. Rows with the same id and text are deduplicated.
    """
    return remove_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``. Null texts stay null."""
    pseudonymized = apply_text_step(
        docs, lambda df: pseudonymize(df, get_pseudonym_secret(spark))
    )
    return pseudonymized.withColumn("n_chars", length("text").cast("bigint"))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids, their byte spans and a round-trip decoding check. Null texts yield no tokens."""
    encoded = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), decode=True)
    summary_columns = {
        "n_tokens": size("ids").cast("bigint"),
        "round_trips": col("decoded") == coalesce("text", lit("")),
    }
    return encoded.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
