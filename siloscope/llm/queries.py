"""Corpus queries over the stored tables, each taking a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siloscope.llm import language_model
from siloscope.llm.byte_bpe import BytePairCodec
from siloscope.llm.corpus import (
    read_documents,
    read_embeddings,
    read_labels,
    read_table,
)
from siloscope.llm.licenses import scan_licenses
from siloscope.llm.neighbours import nearest_neighbours
from siloscope.llm.packing import PackingConfig, assign_sequence_ids, pack_documents
from siloscope.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from siloscope.llm.quality_rules import evaluate_documents
from siloscope.llm.sharding import write_shards
from siloscope.llm.simhash import near_duplicate_groups
from siloscope.llm.token_counts import count_tokens
from siloscope.llm.tokenizing import tokenizer_file
from siloscope.llm.vector_index import build_index
from siloscope.sources.storage import Workspace

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048
QUALITY_THRESHOLD = 0.7


def _is_held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``n_folds``, which is excluded from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(2)


def _concat_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding."""
    embeddings = read_embeddings(spark, sf_dir)
    index = build_index(embeddings, Workspace.fresh(spark, "neighbours"))
    return nearest_neighbours(index, embeddings.where(F.col("vec_id") % 50 == 0), k=5)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's license mentions (the base matches) and license template matches.

    ``score`` is 1 for a template match, 0.5 for a mention only, and 0 otherwise.
    """
    mentions = F.col("mentions")
    licenses = F.col("licenses")
    score = (
        F.when(F.size(licenses) > 0, 1.0).when(F.size(mentions) > 0, 0.5).otherwise(0.0)
    )
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("bigint").alias("n_base"),
        F.array_min(mentions["first_word"]).alias("first_word"),
        F.array_max(mentions["first_word"]).alias("last_word"),
        _concat_labels(mentions["label"]).alias("base_labels"),
        _concat_labels(F.concat(mentions["label"], licenses["label"])).alias("labels"),
        score.alias("score"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus in shards of at most 64 MiB of text and return the shard assignments."""
    path = Workspace.fresh(spark, "shards").path("documents")
    return write_shards(read_table(spark, sf_dir, "documents"), path).select(
        "doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes", "oversized"
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    chunks = pack_documents(
        docs, tokenizer_file(WORD_TOKENIZER), PackingConfig(window=CONTEXT_TOKENS)
    )
    return assign_sequence_ids(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the :func:`packing_manifest` for the whole corpus."""
    return packing_manifest(read_documents(spark, sf_dir))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    workspace = Workspace.fresh(spark, "language-model")
    scores = language_model.train_and_score(
        read_documents(spark, sf_dir), _is_held_out(7), workspace
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def train_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the quality classifier on the stored labels, holding out a quarter of them."""
    train_labels = read_labels(spark, sf_dir).where(~_is_held_out(4))
    return fit_quality_model(read_documents(spark, sf_dir), train_labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's k-NN quality score and predicted label."""
    return score_quality(
        read_documents(spark, sf_dir), train_quality_model(spark, sf_dir)
    ).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it and its host pass the quality rules."""
    return evaluate_documents(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and their decoded bytes."""
    codec = BytePairCodec(spark, tokenizer_file(BYTE_RANKS))
    return codec.decode(codec.encode(read_documents(spark, sf_dir))).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        read_documents(spark, sf_dir), tokenizer_file(WORD_TOKENIZER)
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ``doc_id`` of its near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, sf_dir)).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "component_size",
    )
