"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``docs``. ``folder`` is the corpus folder the documents
came from, which a stage may read further tables from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm import exact_copies, jobs, language, near_copies, packing
from parcelflow.session import run_folder


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which the language model recognises no language."""
    return language.keep_accepted(docs, language.train(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_copies(docs).select(docs.columns)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each component of near copies."""
    return near_copies.keep_first(docs).select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents so that languages and sources reach their weights."""
    return jobs.mix_documents(docs).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, one row per piece."""
    return packing.pack(docs, jobs.vocabulary(), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("language identification", known_languages),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("source mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = jobs.read_documents(spark, folder)
    target = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
