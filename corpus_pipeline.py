"""Prepare a training corpus: filter, de-duplicate, decontaminate, mix and tokenise documents.

Each stage reads what the one before it wrote. ``run(spark, data_dir)`` runs them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import materialise, read_table
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.mixing import mix_documents
from tillroll.llm.simhash import keep_one_per_group
from tillroll.llm.token_files import tokenise
from tillroll.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier finds toxic go."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays."""
    return keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question go."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are taken as often as their source's target asks for."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mixed corpus; one row per document in them.

    Executors still hold memory of the stages before, so few encoded words are kept.
    """
    return tokenise(docs, most_words=200_000)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder, each written before the next."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
