"""Pipeline stages that wrap the corpus operators. Each takes ``(spark, docs, data_dir)``.

All stages except ``write_tokens`` return rows of ``docs`` unchanged, and support extra columns of any name and texts of
any length. Stages keyed on id drop rows with a null id and deduplicate by keeping the greatest row per id. Empty input
produces empty output.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, crc32

from tastegraph.functions.text import named
from tastegraph.llm.decontamination import detect_contamination
from tastegraph.llm.frames import join_by_id, deduplicate_by_id
from tastegraph.llm.inputs import assign_cyclic_weights, read_corpus_table
from tastegraph.llm.jaccard_join import cluster_near_duplicates
from tastegraph.llm.language import LanguageProfiles, is_known_language
from tastegraph.llm.mixing import mix_sources
from tastegraph.llm.token_ids import TokenizerFile, tokenizer_path
from tastegraph.llm.token_records import read_token_records, write_token_records
from tastegraph.sources.scratch import materialize, new_checkpoint_path

# Sort key column passed from ``mix_to_weights`` to ``write_tokens``. Overwrites any existing column with this name.
MIX_ORDER = "mix_order"
BLOCK_WORDS = 2048

VOCABULARY = "word_bpe_49k.json"
END_ID = 1


def _exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    return join_by_id(
        docs, materialize(excluded.select("doc_id")), "doc_id", "left_anti"
    ).to(docs.schema)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Fit language profiles on the labelled documents and keep texts in ``languages`` (default: any fitted language).

    ``is_known_language`` filters out null texts, texts without letters, unknown scripts and gibberish. If no document
    is labelled, every text with a letter is kept. Requesting a language absent from the labels raises ``ValueError``.
    """
    profiles = LanguageProfiles.fit(docs)
    if (
        unknown := set(languages or ()).difference(profiles.languages)
    ) and not docs.isEmpty():
        raise ValueError(f"no document is labelled as {', '.join(sorted(unknown))}")
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    aliases = [
        name if name == "text" else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    predictions = profiles.identify(docs.toDF(*aliases), keep=aliases)
    is_requested = col("lang_pred").isin(
        list(profiles.languages if languages is None else languages)
    )
    return (
        predictions.filter(is_requested & is_known_language())
        .select(*aliases)
        .toDF(*docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates. Texts without words are never duplicates."""
    docs = deduplicate_by_id(docs, "doc_id")
    return _exclude_docs(
        docs, cluster_near_duplicates(docs).filter(col("component_id") != col("doc_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    docs = deduplicate_by_id(docs, "doc_id")
    return _exclude_docs(
        docs,
        detect_contamination(
            docs, read_corpus_table(spark, data_dir, "benchmark")
        ).filter("n_hit > 0"),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the source weights, emitting zero to three copies of each document, each with its ``MIX_ORDER``.

    Documents are never split and are ordered by the scheduled position of their middle word. The last document in a
    source's stream is therefore included if at least half of it is sampled. Texts without words are never sampled.
    """
    docs = deduplicate_by_id(docs.drop(MIX_ORDER), "doc_id")
    mix = mix_sources(docs, assign_cyclic_weights(docs), block_words=BLOCK_WORDS)
    segments = mix.pieces.join(mix.documents.select("doc_id", "size"), "doc_id")
    midpoint_offset = ceil(col("size") / 2) - 1 - col("first_word")
    sort_key = (col("slot") * BLOCK_WORDS + col("place") + midpoint_offset).alias(
        MIX_ORDER
    )
    schedule = materialize(
        segments.filter(midpoint_offset.between(0, col("n_words") - 1)).select(
            "doc_id", sort_key
        )
    )
    return join_by_id(docs, schedule, "doc_id", "inner").select(
        *map(named, docs.columns), MIX_ORDER
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each row as a token id record, and return ``(doc_id, start, n_tokens, ids_crc32)`` read from the files.

    Records are ordered by ``MIX_ORDER`` if present, otherwise by id. ``out_dir`` defaults to a new directory under
    the checkpoint directory. Null texts are treated as empty.
    """
    path = out_dir or new_checkpoint_path(spark, "token-records")
    tokenizer = TokenizerFile.load(tokenizer_path(VOCABULARY), by_word=True)
    write_token_records(
        docs,
        path,
        tokenizer,
        END_ID,
        order_by=MIX_ORDER if MIX_ORDER in docs.columns else "doc_id",
    )
    records = read_token_records(spark, path, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
