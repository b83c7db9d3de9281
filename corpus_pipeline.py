"""Corpus preprocessing pipeline: two quality filters, deduplication and sequence packing.

Each stage consumes the full output of the previous stage. The filters leave all columns
unchanged, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from siloscope.llm.corpus import read_documents
from siloscope.llm.quality_classifier import filter_by_quality_score
from siloscope.llm.quality_rules import filter_passing_documents
from siloscope.llm.queries import (
    QUALITY_THRESHOLD,
    packing_manifest,
    train_quality_model,
)
from siloscope.llm.simhash import drop_near_duplicates
from siloscope.sources.storage import Workspace


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents by quality classifier score, dropping those with null or blank text."""
    return filter_by_quality_score(
        docs, train_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from hosts where most fail."""
    return filter_passing_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact duplicates, near duplicates or repeated rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per document chunk."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, saving each output to the shared workspace."""
    workspace = Workspace.fresh(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.save(name, stage(spark, docs, sf_dir))
    return docs
