"""Jobs over a corpus folder: each operator applied to the whole of its table.

Every job takes ``(spark, folder)``, where ``folder`` holds ``documents.parquet``
(doc_id, text, lang, source) or ``pages.parquet`` (page_id, url, html), and
returns its result in the columns that reports on the corpus use. Jobs that
count tokens read the vocabulary files ``byte_bpe_50k.tiktoken`` and ``.json`` in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import (
    exact_copies,
    language,
    licenses,
    mixing,
    near_copies,
    packing,
    pages,
    personal_data,
    quality,
    sections,
    source_divergence,
    url_filters,
)
from parcelflow.llm.tokens import read_added_tokens, read_ranks, token_counter

SEQUENCE_LENGTH = 2048

#: Target weights among siblings; languages that aren't named weigh 1.
MIX_WEIGHTS = {("en",): 4.0, ("de",): 2.0, ("fr",): 2.0, ("es",): 2.0}
#: Times that a scarce source may be repeated to reach its weight.
MIX_EPOCHS = 4

#: Which sites and sections of sites to take; longer rules come first.
URL_RULES = [
    url_filters.Rule("allow", "com", "/"),
    url_filters.Rule("block", "example.com", "/en/"),
    url_filters.Rule("allow", "www.example.com", "/en/"),
    url_filters.Rule("block", "net", "/es/"),
    url_filters.Rule("block", "net", "/fr/"),
]


def vocabulary() -> dict[bytes | str, int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return read_ranks(f"{path}.tiktoken") | read_added_tokens(f"{path}.json")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return packing.pack(read_documents(spark, folder), vocabulary(), SEQUENCE_LENGTH)


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, as counted in the whole text."""
    return sections.section_tokens(read_documents(spark, folder), vocabulary())


def is_held_out() -> Column:
    """The third of the documents that language models are tested on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted to two thirds of them."""
    docs = read_documents(spark, folder)
    model = language.train(docs.where(~is_held_out()))
    return language.predict(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The copy group of every document and whether the document stays."""
    return exact_copies.copy_groups(read_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """All license texts and notices in the documents, with their places."""
    return licenses.scan(read_documents(spark, folder))


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts, a digest and the list of spans.

    ``n_email, n_ip, n_card, n_phone`` and ``base_sha256`` cover what the fixed
    patterns match; ``spans`` holds those matches and what the tagger adds, as
    ``kind:start:end`` joined by commas.
    """

    def listed(spans: Column) -> Column:
        kind_order = F.array(*map(F.lit, personal_data.KINDS))
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(kind_order, s["kind"]).alias("order"),
            F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text"),
        )))
        return F.concat_ws(",", F.transform(ordered, lambda s: s["text"]))

    found = personal_data.find(read_documents(spark, folder))
    counts = [
        F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it passes the rules."""
    return quality.judge(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by nine tenths of their three-word runs."""
    return near_copies.near_copies(read_documents(spark, folder), width=3, percent=90)


def mix_documents(docs: DataFrame) -> DataFrame:
    """All documents, repeated so that languages and their sources reach their weights."""
    return mixing.mix(
        docs, [F.col("lang"), F.col("source")], token_counter(vocabulary())("text"), MIX_WEIGHTS,
        max_epochs=MIX_EPOCHS,
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents to train on, by id, with the epoch that each is part of."""
    return mix_documents(read_documents(spark, folder)).select("doc_id", "lang", "source", "epoch")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each source differs from that of its language's others."""
    return source_divergence.audit(read_documents(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules let each web page in, by itself or by its aliases."""
    return url_filters.judge(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"), URL_RULES)
