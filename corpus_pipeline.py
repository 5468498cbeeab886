"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

``run(spark, folder)`` reads the tables documents, labels and benchmark of a
folder and applies ``STAGES`` in order.  Each stage works on all that the one
before it kept, and its result is written to the shared work folder before the
next one starts, so a lost executor never sets the job back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.llm import leaks, mixing, near_copies, quality, sharding
from rillet.llm.tables import read, read_documents, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a rule learned from the labels."""
    return quality.good_documents(docs, read(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of equal and nearly equal texts."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers or names."""
    return leaks.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add shard and slot, the place of each document in the training order."""
    return sharding.sharded(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
