"""From raw documents to token ids: filter, deduplicate, redact, mix and encode a corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from souk.llm.batches import written
from souk.llm.byte_bpe import encode_documents, rank_table
from souk.llm.mixing import mixed_documents
from souk.llm.near_duplicates import without_near_duplicates
from souk.llm.quality_rules import fit_line_model, good_documents
from souk.llm.secrets import fit_network, labelled_findings, without_secrets

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, over five-word shingles."""
    return without_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return without_secrets(docs, fit_network(labelled_findings(docs)))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, with the characters that each token covers."""
    return encode_documents(docs, rank_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)), "doc_id", "source")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scans", secret_scans),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
