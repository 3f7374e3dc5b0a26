"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) for a subset of the
documents, and `benchmark` (item_id, text), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    get,
    lit,
    sha2,
    size,
)

from cartable.llm.corpus import prepare_join_side, table
from cartable.llm.decontamination import find_leaks
from cartable.llm.lattice import read_vocabulary
from cartable.llm.likelihood import score_documents
from cartable.llm.mixing import (
    DomainClassifier,
    Mixture,
    sample_copy_count,
    fit_mixture,
)
from cartable.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from cartable.llm.paragraphs import remove_repeated_paragraphs
from cartable.llm.quality import evaluate_quality
from cartable.llm.repeated_strings import remove_repeated_strings
from cartable.llm.shared_words import count_shared_words
from cartable.llm.token_files import TokenLayout, read_documents, write_token_files
from cartable.llm.toxicity import score_held_out
from cartable.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

TOKEN_FOLDER_SETTING = "spark.cartable.tokenFolder"
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
VOCABULARY_FILE = "piece_bpe_32k.model"


def token_file_index(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset and checksum."""
    return export_tokens(table(spark, data_dir, "documents"), tokenizer_dir)


def lattice_scores(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under subword lattice and word-count models, holding out 20%."""
    vocabulary = read_vocabulary(
        _resolve_tokenizer_path(tokenizer_dir, VOCABULARY_FILE)
    )
    return score_documents(table(spark, data_dir, "documents"), vocabulary)


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping the first occurrence, and report the amount removed per document."""
    cleaned = remove_repeated_paragraphs(table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        "text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group, linking those with at least 85% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_groups(
        table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, similarity=0.85),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and return per-document removal counts and a digest of the remaining text.

    `n_shared_words` counts the words in passages of over 50 words that also appear in another document. Such a passage
    can be shorter than 400 bytes, in which case it is not removed.
    """
    docs = table(spark, data_dir, "documents")
    shared_word_counts = prepare_join_side(count_shared_words(docs, min_words=51))
    removal_stats = remove_repeated_strings(docs, length=400).select(
        "key",
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return (
        removal_stats.join(shared_word_counts, "key", "left")
        .fillna(0, "n_shared_words")
        .drop("key")
    )


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, sampling rate in a language-balanced mix, and sampled copy count."""
    mixture, rates = fit_language_mixture(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    domains = lit(list(mixture.classifier.domains)).cast("array<string>")
    argmax_position = array_position("posterior", array_max("posterior")).cast("int")
    return rates.select(
        "key.doc_id",
        "n_tokens",
        get(domains, argmax_position - 1).alias("domain"),
        array_max("posterior").alias("membership"),
        "rate",
        sample_copy_count(col("rate"), col("key")).alias("copies"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is typical enough of its language and source to keep."""
    return evaluate_quality(table(spark, data_dir, "documents")).drop("key")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matching items and the minimum edit distance."""
    leaks = find_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return leaks.withColumn(
        "item_ids", array_join(col("item_ids").cast("array<string>"), ",")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, using a model trained without the labels of a held-out third."""
    return score_held_out(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


def export_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files to the configured directory (default: a new shared one) and return their document index."""
    spark = docs.sparkSession
    output_dir = spark.conf.get(TOKEN_FOLDER_SETTING, None) or new_scratch_path(
        spark, "tokens"
    )
    write_token_files(
        docs,
        output_dir,
        _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILE),
        TokenLayout(END_ID),
    )
    logger.info("wrote the token files to %s", output_dir)
    return read_documents(spark, output_dir)


def fit_language_mixture(
    docs: DataFrame, labels: DataFrame
) -> tuple[Mixture, DataFrame]:
    """Run `fit_mixture` with languages as domains, training the classifier on documents labelled as high quality."""
    high_quality_ids = prepare_join_side(
        labels.filter(col("quality") == 1).select("doc_id").distinct()
    )
    examples = docs.select("doc_id", "text", col("lang").alias("domain")).join(
        high_quality_ids, "doc_id", "left_semi"
    )
    return fit_mixture(docs, DomainClassifier.fit(examples))


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
