"""Removal of lines that many sites share and of long passages that repeat.

Only DataFrame functions are used. A sketch per line counts the sites that
show it; sketches merge by aggregation, so a line on every page costs no
more than another. Only lines whose estimate is near the limit are counted
exactly. A long line is no chance repeat, so a second document is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.source_mix import word_count
from tierline.sources import read_input, written

#: A line on at least this many sites is boilerplate.
SITES = 10
#: A line of more words is a passage, which only one document keeps.
LONG_WORDS = 50
#: Registers of a sketch as a power of two; its standard error is 6.5 percent.
SKETCH_BITS = 8
#: Estimates this close to the limit, as a share of it, are counted exactly.
MARGIN = 0.3


def _stripped(line: Column | str) -> Column:
    """Without the white space around it, such as the carriage return of another line ending."""
    return F.btrim(line, F.lit(" \t\n\v\f\r"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_stripped(line))


def _is_long(line: Column) -> Column:
    # So many words have at least a space between each two.
    return F.when(F.length(line) > 2 * LONG_WORDS, word_count(line) > LONG_WORDS).otherwise(False)


def document_lines(documents: DataFrame, site: str = "source") -> DataFrame:
    """``doc_id``, ``site``, ``line`` (a hash) and ``long`` of every line that
    is not blank, written once. Rows without a ``doc_id`` are left out."""
    named = F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site")
    return written(
        documents.filter("doc_id is not null")
        .select("doc_id", named, F.explode(F.split("text", "\n")).alias("line"))
        .filter(_stripped("line") != "")
        .select("doc_id", "site", _line_key(F.col("line")).alias("line"), _is_long(F.col("line")).alias("long")),
        "lines",
    )


def shared_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """``line, first_doc`` of lines on at least ``sites`` sites and of long
    lines in at least two documents.

    Takes the columns of ``document_lines``; ``first_doc`` is the smallest
    ``doc_id`` with the line.
    """
    passage = F.col("long") & (F.col("first_doc") < F.col("last_doc"))
    spread = written(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("estimate"),
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            F.max("long").alias("long"),
        ).filter(passage | (F.col("estimate") >= sites * (1 - MARGIN))),
        "spread",
    )
    sure = passage | (F.col("estimate") > sites * (1 + MARGIN))
    counted = (
        lines.join(spread.filter(~sure).select("line"), "line", "left_semi")
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return (
        spread.join(counted, "line", "left")
        .filter(sure | (F.col("exact") >= sites))
        .select("line", "first_doc")
    )


def lines_to_drop(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """``doc_id`` and ``drop``, the shared lines that another document keeps;
    one row for each document that has any. Takes ``document_lines``."""
    shared = written(shared_lines(lines, sites), "shared-lines")
    return (
        lines.join(shared, "line")
        .filter(F.col("doc_id") != F.col("first_doc"))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("drop"))
    )


def whole_copies(lines: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """``doc_id`` of those ``doc_ids`` all of whose lines stand in one earlier document.

    That is the document in which the newest of these lines first appeared, or
    one with exactly the same lines. A text put together from several others is
    no copy. Takes ``document_lines``.
    """
    lines = lines.select("doc_id", "line").distinct()
    first = lines.groupBy("line").agg(F.min("doc_id").alias("first_doc"))
    asked = written(lines.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"), "asked-lines")
    newest = asked.join(first, "line").groupBy("doc_id").agg(
        F.max("first_doc").alias("other"), F.count(F.lit(1)).alias("n")
    )
    same_lines = ["n", "sum_a", "sum_b"]
    sums = [F.count(F.lit(1)).alias("n"), F.bit_xor("line").alias("sum_a"), F.bit_xor(F.xxhash64("line")).alias("sum_b")]
    alike = written(asked.groupBy("doc_id").agg(*sums), "line-sums")
    equal = alike.join(alike.groupBy(*same_lines).agg(F.min("doc_id").alias("other")), same_lines)
    asked = asked.join(newest.filter("other < doc_id"), "doc_id")
    held = asked.join(lines.withColumnRenamed("doc_id", "other"), ["other", "line"]).groupBy("doc_id", "n")
    contained = held.agg(F.count(F.lit(1)).alias("found")).filter("found = n").select("doc_id")
    return contained.unionByName(equal.filter("other < doc_id").select("doc_id")).distinct()


def remaining_lines(text: Column, drop: Column) -> Column:
    """The lines of a text, as an array, without those in ``drop``."""
    return F.filter(F.split(text, "\n"), lambda x: (_stripped(x) == "") | ~F.array_contains(drop, _line_key(x)))


def remove_shared_lines(documents: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """Take repeated lines out of all documents but one.

    These are lines that at least ``sites`` sites share, and lines of more
    than 50 words that a second document has, on whatever site.

    Takes ``doc_id``, ``text`` and the column that names the site (null and
    empty count as one site). Lines are compared without the white space around
    them; blank lines stay. The document with the smallest ``doc_id`` keeps
    its copy, so nothing is lost from the corpus as a whole. Returns one row
    per input row: ``doc_id``, ``text`` and ``removed_lines``. Texts without
    such a line, null texts and rows without a ``doc_id`` stay as they are.
    """
    drops = lines_to_drop(document_lines(documents, site), sites)
    stays = remaining_lines(F.col("text"), F.col("drop"))
    changed = F.col("drop").isNotNull() & F.col("text").isNotNull()
    return documents.select("doc_id", "text").join(drops, "doc_id", "left").select(
        "doc_id",
        F.when(changed, F.array_join(stays, "\n")).otherwise(F.col("text")).alias("text"),
        F.when(changed, F.size(F.split("text", "\n")) - F.size(stays)).otherwise(0).cast("bigint").alias("removed_lines"),
    )


def run_shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without lines that ten or more sources share and repeated passages."""
    return remove_shared_lines(read_input(spark, data_dir, "documents"))
