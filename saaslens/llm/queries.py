"""Corpus jobs as functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm import (
    decontamination, filter_audit, fingerprints, html_text, language_model, mixing, near_duplicates, quality, secrets, tokens, toxicity,
    vector_codes,
)
from saaslens.session import scratch_path
from saaslens.sources.tables import scan_table

WORD_TRIPLES_85 = near_duplicates.Similarity(words=3, percent=85)
TOXICITY_CHAIN = ("low_quality", "toxic")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items found in documents, with their place and alignment score."""
    return decontamination.find_leaks(scan_table(spark, source, "documents"), scan_table(spark, source, "benchmark"))


def token_files(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as token ids, read the files back and sum up each document's ids."""
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(scan_table(spark, source, "documents"), path, default_tokenizer())
    return tokens.checksums(spark, path)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """The words that a mix of sources by weight takes from each document."""
    return mixing.taken_words(scan_table(spark, source, "documents"))


def text_quality(spark: SparkSession, source: str) -> DataFrame:
    """Repetition and symbol measures of every document, and whether it is kept."""
    return quality.measure_quality(scan_table(spark, source, "documents"))


def page_text(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(scan_table(spark, source, "pages"))


def toxic_texts(spark: SparkSession, source: str) -> DataFrame:
    """The chance that each document is of low quality and toxic, learnt from the labelled ones.

    The labels hold one column for toxicity; low quality comes before it in
    the chain, as much junk text is labelled toxic too.
    """
    documents = scan_table(spark, source, "documents")
    labels = scan_table(spark, source, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.train_chain(documents, labels, TOXICITY_CHAIN).score(documents)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share 85 % of their word triples."""
    return near_duplicates.near_duplicates(scan_table(spark, source, "documents"), WORD_TRIPLES_85)


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Passwords, access keys and tokens in every document."""
    return secrets.find_secrets(scan_table(spark, source, "documents"))


def text_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """The likelihood of every document under a model of four fifths of them, split by a hash of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(scan_table(spark, source, "documents"), held_out)


def filter_removals(spark: SparkSession, source: str) -> DataFrame:
    """What five text filters remove in each language, in every order and on average."""
    return filter_audit.audit_filters(scan_table(spark, source, "documents"), scan_table(spark, source, "labels"))


def close_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most."""
    return fingerprints.close_texts(scan_table(spark, source, "documents"))


def compressed_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding as eight codebook indexes, with the error that this makes."""
    return vector_codes.compress_vectors(scan_table(spark, source, "embeddings"))
