"""Corpus jobs over a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitat.llm import (bpe, html_text, importance, language_model, lexical_search, near_duplicates, packing, quality,
                         repeats, shards, toxicity, vector_search, warc)
from habitat.sources.tables import read_table

N_SHARDS = 8
QUERY_STEP = 50  # every vector whose id it divides is searched for


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records read back.  A gap in the new archives fails the job."""
    index = warc.archive_pages(read_table(spark, folder, "pages"))
    gap = F.raise_error(F.concat(F.lit("unreadable record in "), "path", F.lit(": "), "problem"))
    return index.select(
        F.when(F.col("problem").isNull(), F.col("page_id")).otherwise(gap).alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "path", "offset", "length")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all others."""
    data = vector_search.whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return vector_search.top_products(data.where(F.col("id") % QUERY_STEP == 0), data)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.classes(read_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without long repeated strings."""
    return repeats.repeat_report(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    field = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.score_documents(docs, field).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", "predicted", "spans")


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdicts of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.measure(docs).select("doc_id", "quality.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the training windows."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.encode_documents(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with row counts one apart at most."""
    return shards.assign_shards(read_table(spark, folder, "documents"), N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts."""
    return importance.draw_similar(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    return language_model.score_documents(docs, language_model.held_out("doc_id"))
