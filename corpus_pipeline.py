"""Prepare a training corpus: the stages that documents pass, in order.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before it kept, and returns their columns. Between stages the documents
are written and read again, so a lost executor costs only work of its stage. A
new run starts from the first stage.

A stage that removes documents leaves out no row without a ``doc_id``, and null
or empty texts stay unless the stage says otherwise. No documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.boilerplate_lines import document_lines, lines_to_drop, remaining_lines, whole_copies
from tierline.llm.decontamination import find_leaks
from tierline.llm.near_dedup import near_duplicates
from tierline.llm.quality_rules import judge_quality
from tierline.llm.source_mix import mix_sources
from tierline.sources import read_input, written


#: Documents that share this much of their word shingles are near copies.
NEAR_PERCENT = 80


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``ids``; other columns may have any name."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, those without text among them."""
    return _without(docs, judge_quality(docs).filter("not kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that many sources share and repeated passages. A document
    goes only if nothing is left of it or one earlier document has all its lines."""
    lines = document_lines(docs)
    drops = written(lines_to_drop(lines).withColumnRenamed("drop", "_drop"), "lines-to-drop")
    joined = _without(docs, whole_copies(lines, drops)).join(drops, "doc_id", "left")
    changed = F.col("_drop").isNotNull() & F.col("text").isNotNull()
    text = F.when(changed, F.array_join(remaining_lines(F.col("text"), F.col("_drop")), "\n")).otherwise(F.col("text"))
    return (
        joined.withColumn("text", text)
        .filter(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("bigint"))
        .select(*docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of those
    that repeat its ``doc_id`` and text."""
    groups = near_duplicates(docs, NEAR_PERCENT).filter("doc_id is not null").groupBy("doc_id")
    found = groups.agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("n")).filter("not kept or n > 1")
    found = written(found, "repeats")
    repeated = docs.join(found.filter("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return _without(docs, found).unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Without items, all stay."""
    return _without(docs, find_leaks(docs, read_input(spark, data_dir, "benchmark")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share; null is a source of its own."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
