"""Queries over the corpus tables stored as ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.batches import held_out, written
from souk.llm.byte_bpe import rank_table, token_digests
from souk.llm.filter_audit import count_failures, filter_interactions
from souk.llm.language import identify_languages, learn_profiles
from souk.llm.mixing import mix_sources
from souk.llm.near_duplicates import near_duplicates
from souk.llm.nearest import nearest_neighbours
from souk.llm.page_text import page_texts, read_pages, wrappers
from souk.llm.phrases import mine_phrases
from souk.llm.quality_model import fit_quality_model, score_documents, with_statistics
from souk.llm.quality_rules import fit_line_model, judge_documents
from souk.llm.token_files import read_token_files, write_token_files
from souk.session import fresh_path


def corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's near-duplicate component over two-word shingles."""
    return near_duplicates(corpus(spark, root, "documents"), shingle_words=2)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, by profiles of the documents that are not held out."""
    docs = corpus(spark, root, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    rows = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return identify_languages(rows, profiles, "doc_id", "held_out")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    mixed = mix_sources(corpus(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    docs = corpus(spark, root, "documents")
    return judge_documents(docs, fit_line_model(docs, corpus(spark, root, "labels")))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score, learned from labelled documents that are not held out."""
    docs = corpus(spark, root, "documents").withColumn("held_out", F.coalesce(held_out(), F.lit(False)))
    described = written(with_statistics(docs, "doc_id", "held_out"), "statistics")
    labels = corpus(spark, root, "labels").where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = fit_quality_model(described.where(~held_out()).join(labels, "doc_id"))
    scores = score_documents(described, model, "doc_id", "held_out")
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    ranks = rank_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return token_digests(corpus(spark, root, "documents"), ranks)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = corpus(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page."""
    pages = written(read_pages(corpus(spark, root, "pages")), "page-lines")
    texts = page_texts(pages, written(wrappers(pages), "wrappers"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove at each step of each of their orders."""
    return filter_interactions(count_failures(corpus(spark, root, "documents"), corpus(spark, root, "labels")), "ABCDE")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place, length and checksum in files of token ids, as read back from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        tokenizer = spark.sparkContext.broadcast(source.read())
    folder = fresh_path(spark, "token-files")
    write_token_files(corpus(spark, root, "documents"), folder, tokenizer, end_id=2)
    length = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, folder).select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language."""
    return mine_phrases(corpus(spark, root, "documents"))
