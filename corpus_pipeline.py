"""From raw documents to token ids: known languages, no near copies, no secrets, mixed by source.

`STAGES` lists the stages in order. Each takes the session, the documents that the stage before
kept and the folder of input tables. All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm import byte_bpe, credentials, languages, mixing, near_duplicates
from rollbook.settings import work_folder


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read like none of the languages in `lang`."""
    return languages.accepted_documents(docs, languages.language_models(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets; every document stays."""
    return credentials.masked_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source as often as its weight asks; a document taken twice is there twice."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encoded_texts(docs, byte_bpe.ranks_path())


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
