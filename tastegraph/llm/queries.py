"""Queries that run each corpus operator over a full table in a directory of Parquet tables.

The tables are ``documents (doc_id, text, lang, source)``, ``embeddings (vec_id, embedding, label)``,
``pages (page_id, url, html)``, ``benchmark (item_id, text)`` and ``labels (doc_id, quality)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
)

from tastegraph.llm import stages
from tastegraph.llm.decontamination import detect_contamination
from tastegraph.llm.embedding_dedup import find_near_duplicate_vectors
from tastegraph.llm.html_extraction import extract_main_text
from tastegraph.llm.inputs import assign_cyclic_weights, read_corpus_table
from tastegraph.llm.jaccard_join import cluster_near_duplicates
from tastegraph.llm.language import LanguageProfiles
from tastegraph.llm.lexical_search import search_documents
from tastegraph.llm.license_templates import BASE_PHRASES, TEMPLATES
from tastegraph.llm.licenses import scan_licenses
from tastegraph.llm.line_dedup import drop_repeated_lines
from tastegraph.llm.mixing import mix_sources
from tastegraph.llm.quality import (
    QualityRanker,
    find_best_drop_share,
    apply_quality_threshold,
    preferences_from_labels,
)
from tastegraph.llm.token_counts import count_section_tokens, lead_and_body_sections
from tastegraph.llm.token_ids import tokenizer_path
from tastegraph.llm.vector_codes import compress_vectors
from tastegraph.operators.joins import lookup_join

TOKEN_COUNT_VOCABULARY = "byte_bpe_50k.tiktoken"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _join_distinct_values(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them. The rest are ``held_out`` for evaluation."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(1, 3).alias("held_out")
    )
    return LanguageProfiles.fit(docs.filter(~col("held_out"))).identify(
        docs, keep=["doc_id", "held_out"]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = _read_documents(spark, data_dir)
    mixed = mix_sources(docs, assign_cyclic_weights(docs)).documents
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.95, its connected component and its keep flag."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of exact base phrase matches."""
    template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_spans = F.filter(
        "spans",
        lambda s: s.template.isin(template_ids)
        & (s.end_word - s.first_word == s.covered),
    )
    scanned = scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_spans
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _join_distinct_values(col("base.label")).alias("base_labels"),
        _join_distinct_values(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a digest of the matched item ids."""
    overlap = detect_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_join_distinct_values(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def token_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token id records, then read them back and summarize each record."""
    return stages.write_tokens(
        spark,
        _read_documents(spark, data_dir).select("doc_id", "text"),
        data_dir,
        out_dir,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, and count the removed lines and runs."""
    deduplicated = drop_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.withColumn("n_runs", size("runs").cast("bigint")).drop("runs")


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's opening sentence, lead paragraph and body.

    Word tokens include their leading space, so each token is attributed to the section of its last character.
    """
    vocabulary_path = tokenizer_path(TOKEN_COUNT_VOCABULARY)
    return count_section_tokens(
        _read_documents(spark, data_dir),
        lead_and_body_sections(),
        vocabulary_path,
        rule="last",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on three quarters of the labels. The rest are ``held_out``."""
    held_out = _in_fold(2, 4)
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", held_out.alias("held_out")
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    ranked = QualityRanker.fit(docs, preferences_from_labels(labels)).rank(
        docs, keep=["doc_id", "held_out"]
    )
    classified = apply_quality_threshold(ranked, find_best_drop_share(ranked, labels))
    return classified.select(
        "doc_id",
        "held_out",
        "score",
        col("is_kept").cast("int").alias("predicted"),
        "strength",
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return search_documents(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each vector to four bytes, reporting per-vector and per-label error and a digest of the codebooks."""
    codebooks, codes = compress_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    # Wrap the label in an array to make the join key null-safe.
    encoded = codes.withColumn("label", array("label"))
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = lit(codebooks.sha256()).alias("codebooks_sha256")
    hex_code = lower(F.hex("code")).alias("code")
    return lookup_join(encoded, label_errors, ["label"]).select(
        "vec_id", hex_code, "error", "label_error", digest
    )
