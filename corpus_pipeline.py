"""Prepare a corpus for training: from raw documents to a deduplicated, mixed and tokenised training order.

Each stage works on what the stage before it kept. Its result is written as
Parquet and read again, so a stage can be repeated or inspected on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import bpe, line_dedup, mixing, near_duplicates, toxicity
from hirelake.llm.tables import read, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    scored = toxicity.score(docs, toxicity.trained_on(spark, sf_dir), "_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts, and count the characters anew."""
    columns = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return line_dedup.deduplicate_lines(docs).withColumns(columns).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into training order, as often as the mix of sources takes them."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with the decoded text they stand for."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def in_written_order(docs: DataFrame) -> DataFrame:
    """Number the rows of Parquet files by the order in which a sorted result was written, as ``position``.

    Spark reads files in an order of its own. Their names begin with the number of
    the task that wrote them, and tasks follow the sort.
    """
    task = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("long")
    return docs.select("*", F.col("_metadata.row_index").alias("_row"), task.alias("_task")).select(
        *[c for c in docs.columns if c != "position"], (F.col("_task") * 2**40 + F.col("_row")).cast("long").alias("position")
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    The result is in training order; ``position`` keeps that order for readers of its files.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
        if stage is mix_sources:
            docs = in_written_order(docs)
    return docs.orderBy("position")
