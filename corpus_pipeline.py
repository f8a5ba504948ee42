"""Preparing a corpus for training: from raw documents to the final mix.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before kept and returns documents; its result is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knit.llm.decontamination import documents_without_leaks
from knit.llm.language import documents_in_known_languages
from knit.llm.line_dedup import documents_without_repeated_lines
from knit.llm.mixing import mix_documents
from knit.llm.near_duplicates import one_of_each_group
from knit.session import remove_folder, scratch_path, scratch_removed
from knit.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a language; texts without letters go."""
    return documents_in_known_languages(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated lines; documents made of nothing else go."""
    return documents_without_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return documents_without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages.

    Once a stage's documents are written, its own tables and the documents
    before it are removed.
    """
    docs, before = read_table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with scratch_removed(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
