"""From raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import decontaminate, line_dedup, mixing, quality_rules, simhash
from tabflow.llm.common import free_name, landed
from tabflow.llm.queries import MIXTURE, mixture_levels
from tabflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the corpus policy's quality rules reject."""
    ledger, = free_name(docs, "ledger")
    toxic = quality_rules.toxic_stems(docs, read_table(spark, tables_dir, "labels"))
    return (quality_rules.rule_ledger(docs, into=ledger, toxic=toxic)
            .filter(quality_rules.passes(F.col(ledger), "corpus-3")).drop(ledger))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that many sources carry out of the texts."""
    return line_dedup.remove_widespread_lines(docs, length="n_chars")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents, and how often each is used, by the mixture's target weights."""
    copies, = free_name(docs, "copies")
    return mixing.mix(docs, mixture_levels(), MIXTURE, copies=copies)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture made from the table `documents`."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
