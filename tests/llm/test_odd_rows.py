"""Every corpus operator on empty tables, nulls, repeats and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierline.llm import (
    boilerplate_lines,
    chat_format,
    decontamination,
    html_text,
    near_dedup,
    quality_rules,
    source_mix,
    token_counts,
    toxicity,
    url_filter,
)

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LONG = "every good word of it " * 4000
ODD = [
    (1, None, None, None, None),
    (2, "", "en", "", 0),
    (3, " \n\t\n ", "xx", "a", 5),
    (4, "one", None, "a", 3),
    (5, "x" * 50_000, "en", "b", 50_000),
    (6, LONG, "en", "b", len(LONG)),
    (7, LONG, "en", "c", len(LONG)),
    (8, "é\u2003ü \U0001f600 \0 <|im_end|>", "fr", "c", 9),
    (8, "é\u2003ü \U0001f600 \0 <|im_end|>", "fr", "c", 9),
    (None, "a row without an id", "en", "c", 19),
]
# Columns that the operators also use as names of their own.
CLASHING = ["key", "row", "size", "target", "line", "band", "kept", "score", "drop", "component", "_cleaned2"]


def learned_model():
    texts = ["you rotten potato of a man"] * 20 + ["a fine day in the garden"] * 20
    return toxicity.fit(texts, [True] * 20 + [False] * 20, 0.5)


def benchmark(spark, rows=((1, "every good word of it"), (2, None), (3, ""), (4, "two words"), (None, "a b c"))):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


OPERATORS = {
    "near duplicates": near_dedup.near_duplicates,
    "shared lines": boilerplate_lines.remove_shared_lines,
    "quality": quality_rules.judge_quality,
    "mix plan": source_mix.copies_to_take,
    "tokens": token_counts.count_tokens,
    "toxicity": lambda d: toxicity.score_toxicity(d, learned_model()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_documents_give_one_row_each(spark, name):
    odd = spark.createDataFrame(ODD, DOCUMENTS)
    plain = OPERATORS[name](odd)
    assert sorted(plain.select("doc_id").collect(), key=str) == sorted(odd.select("doc_id").collect(), key=str)
    extra = odd.withColumns({c: F.lit("other") for c in CLASHING})
    assert sorted(map(str, OPERATORS[name](extra).collect())) == sorted(map(str, plain.collect()))
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_leaks_of_odd_documents(spark):
    odd = spark.createDataFrame(ODD, DOCUMENTS).withColumns({c: F.lit("other") for c in CLASHING})
    found = decontamination.find_leaks(odd, benchmark(spark))
    assert sorted((r.doc_id, r.item_id, r.score) for r in found.collect()) == [(6, 1, 1.0), (7, 1, 1.0)]
    assert decontamination.find_leaks(odd.limit(0), benchmark(spark)).collect() == []
    assert decontamination.find_leaks(odd, benchmark(spark, [(1, None)])).collect() == []


def test_pages_and_urls(spark):
    schema = "page_id bigint, url string, html string"
    rows = [(1, None, None), (2, "", ""), (3, "no scheme/path", "<p>unclosed"), (3, "http://A.b", "<"), (None, "x://", "&amp;")]
    pages = spark.createDataFrame(rows, schema).withColumn("text", F.lit(1)).withColumn("host", F.lit(2))
    assert sorted(r.text for r in html_text.extract_text(pages).collect()) == ["", "", "&", "<", "unclosed"]
    got = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {(i, h, "", None, "allow") for i, h in ((1, ""), (2, ""), (3, ""), (3, "a.b"), (None, ""))}
    for operator in (html_text.extract_text, url_filter.judge_urls):
        assert operator(pages.limit(0)).collect() == []


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat_format.conversation_digests(chat_format.format_conversations(none)).collect() == []


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_stages_keep_the_columns(spark, tmp_path, stage):
    benchmark(spark).write.parquet(str(tmp_path / "benchmark.parquet"))
    odd = spark.createDataFrame(ODD, DOCUMENTS).withColumn("kept", F.lit("other")).withColumn("key", F.lit(1))
    assert stage[1](spark, odd, str(tmp_path)).columns == odd.columns
    assert stage[1](spark, odd, str(tmp_path)).count() <= 3 * len(ODD)
    assert stage[1](spark, odd.limit(0), str(tmp_path)).collect() == []


def test_near_copies_from_80_percent_on_go(spark, tmp_path):
    words = [f"word{i}" for i in range(104)]
    # Two changed words spoil 10 of 100 shingles: 90 of 110 are shared, 81.8 percent.
    copy = ["other" if i in (30, 60) else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words), "en", "a", 0), (2, " ".join(copy), "en", "a", 0)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCUMENTS), str(tmp_path))
    assert [r.doc_id for r in kept.collect()] == [1]


def test_copies_leave_no_remnants_of_short_lines(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"a title\n{passage}{own}", "en", "a", 0) for i, own in enumerate(["", "", "\nown"])]
    got = corpus_pipeline.drop_shared_lines(spark, spark.createDataFrame(rows, DOCUMENTS), str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in got} == {0: rows[0][1], 2: "a title\nown"}


def test_repeated_rows_shrink_to_one(spark, tmp_path):
    line = "a line that all the sources share"
    rows = [(i, f"{line}\nown words of text {i} and no other", "en", f"s{i}", 0) for i in range(12)]
    docs = spark.createDataFrame(rows + 3 * rows[5:6] + [(None, "no id", "en", "a", 0)] * 2, DOCUMENTS)
    cleaned = corpus_pipeline.drop_shared_lines(spark, docs, str(tmp_path))
    assert cleaned.count() == 17 and cleaned.filter(F.col("text").contains(line)).count() == 1
    kept = corpus_pipeline.drop_near_duplicates(spark, cleaned, str(tmp_path))
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*range(12), None, None], key=str)


def test_texts_made_of_lines_of_several_others_stay(spark, tmp_path):
    """Only a copy of one document goes, however many of its lines are elsewhere."""
    lines = [f"line number {i} of several" for i in range(8)]
    shared = " ".join(f"word{i}" for i in range(60))
    texts = [f"{line}\nown words of text {i}" for i, line in enumerate(lines)] + [shared + "\nmore\r"]
    mixed = "\n".join([shared, *lines])
    rows = [(i, text, "en", "a", 0) for i, text in enumerate([*texts, mixed, mixed, f"{shared}\r\nmore"])]
    got = corpus_pipeline.drop_shared_lines(spark, spark.createDataFrame(rows, DOCUMENTS), str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in got if r.doc_id > 8} == {9: "\n".join(lines)}
