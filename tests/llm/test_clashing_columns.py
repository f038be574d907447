"""Filters over documents whose other columns have the names that the filters use themselves."""

import pytest
from pyspark.sql import functions as F

from ionospark.llm import decontaminate, jaccard, line_dedup
from ionospark.llm.tables import free_name

PASSAGE = " ".join(f"word{i}" for i in range(40))
NAMES = ["gone", "id_with_runs", "repeated_runs", "kept_lines", "hit_id", "hit_text", "hit_spans", "word_pieces",
         "first_word", "id", "runs", "row", "key", "hash", "n", "text_hash", "items", "spans", "src"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, PASSAGE + "\nfirst"), (2, PASSAGE + "\nsecond"), (3, "something else"), (4, None), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({n: F.lit(n) for n in NAMES})


def unchanged(df, docs):
    assert df.columns == docs.columns
    rows = df.collect()
    assert all(r[n] == n for r in rows for n in NAMES)
    return {r.doc_id: r.text for r in rows}


def test_a_free_name_differs_from_every_column(docs):
    assert free_name(docs, "Gone") == "Gone_" and free_name(docs, "other") == "other"


def test_repeated_lines(docs):
    assert unchanged(line_dedup.remove_repeated_lines(docs), docs) == {
        1: PASSAGE + "\nfirst", 2: "second", 3: "something else", 4: None, None: "no id"}


def test_near_duplicates(docs):
    assert set(unchanged(jaccard.keep_one_of_each_group(docs), docs)) == {1, 3, 4, None}


@pytest.mark.parametrize("remove", ["documents", "spans"])
def test_benchmark_passages(spark, docs, remove):
    benchmark = spark.createDataFrame([("b", PASSAGE)], "item_id string, text string")
    left = unchanged(decontaminate.decontaminate(docs, benchmark, remove), docs)
    assert left == {3: "something else", 4: None, None: "no id"} | (
        {1: "first", 2: "second"} if remove == "spans" else {})
