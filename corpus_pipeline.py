"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and write token records.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept. Its result
is stored as Parquet and read again as the next stage's documents, so no lineage grows across
stages and a lost executor repeats only work of the current one.

All stages accept null, empty and very long texts, null ids, repeated rows, empty tables and any
further columns. Null and empty texts are neither toxic nor contaminated nor near-duplicates of
others; each is written as a record that holds only the end token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import decontamination, jobs, minhash_dedup, mixing, toxicity
from starforge.llm.texts import filter_texts
from starforge.session import materialise, passing_work_dirs, remove_work_dirs


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the cutoff."""
    lexicon = toxicity.learn_lexicon(docs, jobs.learning_labels(spark, folder))

    def scores(rows: DataFrame, keep: list[str], text: str) -> DataFrame:
        return toxicity.score_texts(rows, lexicon, keep, text)

    return filter_texts(docs, "text", scores, F.col("score") < toxicity.CUTOFF)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies inside benchmark passages."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")

    def hits(rows: DataFrame, keep: list[str], text: str) -> DataFrame:
        return decontamination.benchmark_hits(rows, benchmark, keep, text)

    return filter_texts(docs, "text", hits, ~decontamination.is_contaminated())


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents, repeated or left out so that sources reach their target weights."""
    return mixing.mix(docs)


def write_token_records(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The index of the token records that hold the mixed corpus."""
    return jobs.write_and_index(spark, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("source mix", mix_sources),
    ("token records", write_token_records),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the last stage's result.

    Once a stage's result is stored, its input and its intermediate tables are deleted. The last
    result and the files of token records remain.
    """
    docs, read = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in STAGES:
        with passing_work_dirs() as made:
            docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
        *passing, result = made
        remove_work_dirs(spark, [*read, *passing])
        read = [result]
    return docs
