"""Queries that run the corpus operators on the tables in a data directory, using production parameters."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    try_element_at,
    zeroifnull,
)

from crosswind.llm.decontamination import find_contamination
from crosswind.llm.language import fit_language_model, identify_languages
from crosswind.llm.main_text import extract_main_text
from crosswind.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from crosswind.llm.pieces import encode_pieces
from crosswind.llm.pseudonyms import pseudonymize
from crosswind.llm.quality import (
    fit_quality_classifier,
    extract_host,
    extract_first_path_segment,
    score_quality,
)
from crosswind.llm.sharding import assign_shards
from crosswind.llm.token_ids import TokenEncoder
from crosswind.llm.token_store import write_token_store
from crosswind.llm.vector_duplicates import find_near_duplicate_vectors
from crosswind.llm.word_cache import resolve_tokenizer_path
from crosswind.sources.workspace import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
SECRET_SETTING = "spark.crosswind.pseudonyms.secret"

_log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_site_columns() -> tuple[Column, Column]:
    """Return host and path columns parsed from ``source``. The path falls back to ``lang`` if the source has none."""
    return extract_host("source"), coalesce(
        extract_first_path_segment("source"), "lang"
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, falling back to a public default suitable only for testing."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    return secret or "public example"


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, SHA-256 digests of its token ids and decoded text, and bytes spanned."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), model_path, decode=True
    )
    spanned_bytes = zeroifnull(try_element_at("ends", lit(-1)) - get("starts", 0)).cast(
        "bigint"
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        spanned_bytes.alias("spanned_bytes"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 3-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(words=3, threshold=0.85),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination (overlaps of ten or more words) and the items it matches."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group, using a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read each back by key and return its offset, length and checksum."""
    encoder = TokenEncoder(
        resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir), end_id=1, wordwise=True
    )
    store = write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        out_dir or new_scratch_path(spark, "tokens"),
        encoder,
    )
    stored = store.read(store.keys(spark), packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxic probabilities, based on its text and site, and its ``keep`` flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(
        docs, fit_quality_classifier(docs, labels), *document_site_columns()
    ).drop("row_key")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the offsets of the replacements."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pseudonymize(docs.select("doc_id", "text"), get_pseudonym_secret(spark))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of nearly equal byte size."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )
