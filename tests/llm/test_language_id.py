"""Language identification: held-out accuracy on generated words, and odd rows."""

import random

from pyspark.sql import functions as F

from ionospark.llm import language_id

# made up for the tests: three languages with their own syllables
SYLLABLES = {"aa": ["ba", "ko", "mi", "tu"], "bb": ["sch", "ung", "er", "ach"], "cc": ["eau", "ré", "ion", "ou"]}


def text(lang, rng, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, text(lang, rng), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 !", "bb"), (1003, "ba ko", None), (None, "ba", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    model = language_id.fit(docs.where("doc_id % 5 != 0 OR doc_id IS NULL"))
    assert model.languages == ["aa", "bb", "cc"]
    got = docs.select("doc_id", "lang", language_id.predict("text", model).alias("p")).collect()
    held = [r for r in got if r.doc_id is not None and r.doc_id < 180 and r.doc_id % 5 == 0]
    assert sum(r.p.lang == r.lang for r in held) / len(held) > 0.98
    by_id = {r.doc_id: r.p for r in got}
    assert all((by_id[i].lang, by_id[i].score) == ("und", 0.0) for i in (1000, 1001, 1002))
    assert by_id[1003].lang == "aa" and all(0 <= r.p.score <= 1 for r in got)


def test_without_labels_everything_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    assert docs.select(language_id.predict("text", model).alias("p")).first().p.lang == "und"
    assert language_id.fit(docs.limit(0)).languages == []
