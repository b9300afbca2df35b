"""Corpus jobs: each reads whole tables of a folder, applies one operator with its
production settings and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import language_id, mixing, packing, token_files
from quotelake.llm.compression_rules import compression_verdicts
from quotelake.llm.filter_audit import audit_filters
from quotelake.llm.labelled import held_out
from quotelake.llm.ngram_join import near_duplicate_groups
from quotelake.llm.quality_model import quality_score, train_quality
from quotelake.llm.resampling import resample
from quotelake.llm.secret_scan import STRONG, describe_spans, find_secrets
from quotelake.llm.tokens import vocabulary_path
from quotelake.llm.toxicity import toxicity_score, train_toxicity
from quotelake.llm.vector_search import nearest_neighbours
from quotelake.session import new_work_dir, read_table


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files of all documents and index what they hold."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, vocabulary_path())
    index = token_files.read_token_files(spark, path).select(
        "block",
        "place",
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
    written = new_work_dir(spark, "token-index")
    index.write.parquet(written)
    return token_files.document_offsets(spark.read.parquet(written)).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_path())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, repeats counted."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def compression_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and compression rules for every document."""
    return compression_verdicts(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the third that training never saw marked."""
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    score = toxicity_score(F.col("text"), train_toxicity(documents, labels))
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the third that training never saw marked."""
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    score = quality_score(F.col("text"), train_quality(documents, labels))
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by strong kind, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    strong = F.filter("spans", lambda span: span["rank"] < len(STRONG))
    count = lambda rank: F.size(F.filter("spans", lambda span: span["rank"] == rank)).cast("long")
    return found.select(
        "doc_id",
        *(count(rank).alias(f"n_{name}") for rank, (name, _, _) in enumerate(STRONG)),
        F.sha2(describe_spans(strong), 256).alias("base_sha256"),
        describe_spans(F.col("spans")).alias("spans"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those like the benchmark's texts preferred."""
    return resample(*(read_table(spark, folder, name) for name in ("documents", "benchmark")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove in every order, by language."""
    return audit_filters(*(read_table(spark, folder, name) for name in ("documents", "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with the fifth that training never saw marked."""
    documents = read_table(spark, folder, "documents")
    model = language_id.train_languages(documents, language_id.vocabulary_path())
    return documents.select(
        "doc_id", language_id.held_out().alias("held_out"), language_id.text_language(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.*")
