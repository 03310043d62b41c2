"""From raw documents to token files for training: clean, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, source), where `source` is the folder of the
tables, and returns the documents for the next one.  The last one returns a
row per document in the token files.

Documents without text fail the quality rules.  Of equal rows one is left, and
of near duplicates the one with the smallest id; a document without an id stays
only if no near duplicate has one.  An empty table gives empty token files.
Further columns are carried along as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saaslens.llm import decontamination, mixing, near_duplicates, quality, tokens
from saaslens.llm.queries import default_tokenizer
from saaslens.llm.storage import stored
from saaslens.session import scratch_path
from saaslens.sources.tables import scan_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontamination.drop_leaks(docs, scan_table(spark, source, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents in the proportions of the sources' weights; some are there twice."""
    return mixing.mix_sources(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Each document's place, length and checksum in the token files."""
    path = scratch_path(spark, "training-tokens")
    tokens.write_tokens(docs, path, default_tokenizer())
    return tokens.checksums(spark, path)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents, each to the stored result of the one before."""
    docs = scan_table(spark, source, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source)
