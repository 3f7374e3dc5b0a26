"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, language mixing and tokenisation.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages but the last
preserve the input columns. The first stage drops null or empty texts, and the second also removes exact duplicate
rows. Other nulls pass through, and empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartable.llm.corpus import table
from cartable.llm.decontamination import drop_leaks
from cartable.llm.jobs import export_tokens, fit_language_mixture
from cartable.llm.near_duplicates import drop_near_duplicates
from cartable.llm.quality import drop_low_quality
from cartable.sources.scratch import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample common languages and upsample rare ones, preserving the expected word count. Copies share an ID."""
    mixture, _ = fit_language_mixture(docs, table(spark, sf_dir, "labels"))
    return mixture.apply(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to `spark.cartable.tokenFolder`, and return each document's location and checksum."""
    return export_tokens(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_languages),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
