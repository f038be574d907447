"""Benchmark passages against a direct search over word lists."""

import random
import re

from ionospark.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def direct(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        n = min(13, len(theirs))
        if n:
            for window in {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)}:
                for i in range(len(own) - n + 1):
                    if tuple(own[i:i + n]) == window:
                        hit |= set(range(i, i + n))
                        found.add(str(item))
    return len(own), len(hit), sorted(found)


def tables(spark):
    # made up for the tests: random words, with passages of the items copied into some texts
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["Ab", "c", "dé", "e9", "F", "g"]) for _ in range(n))
    items = [(i, say(rng.randint(14, 40))) for i in range(6)]
    items += [(6, "Only three words"), (7, None), (8, "..."), (9, items[0][1]), (10, "Élan vital")]
    docs = [(i, f"{say(60)}, {items[i % 6][1].upper() if i % 4 == 0 else ''}! {say(20)}") for i in range(40)]
    docs += [(40, None), (41, ""), (42, "only THREE-words"), (43, "élan vital"), (44, "Élan vital x"), (2, docs[2][1]),
             (2, "other text"), (None, items[1][1]), (45, (say(50) + " ") * 200 + items[2][1]), (46, "...--" + items[3][1])]
    return (docs, items, spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_passages_equal_a_direct_search(spark):
    docs, items, d, b = tables(spark)
    key = lambda r: (str(r[0]), r[1:])
    want = sorted(((i, *direct(t, items)) for i, t in docs), key=key)
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_passages(d, b).collect()]
    assert sorted(got, key=key) == want


def test_large_benchmarks_are_joined(spark, monkeypatch):
    _, _, d, b = tables(spark)
    columns = ["doc_id", "n_words", "n_hit", "items"]
    few = decontaminate.find_passages(d, b).select(columns).collect()
    monkeypatch.setattr(decontaminate, "LARGEST_SET", 3)
    assert sorted(map(str, decontaminate.find_passages(d, b).select(columns).collect())) == sorted(map(str, few))


def test_removal(spark):
    docs, items, d, b = tables(spark)
    bad = lambda t: (lambda n, hit, _: hit > 0 and 20 * hit >= n)(*direct(t, items))
    kept = decontaminate.decontaminate(d, b).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept))) == sorted(str(x) for x in docs if not bad(x[1]))
    cleaned = decontaminate.decontaminate(d, b, remove="spans")
    assert cleaned.columns == d.columns and cleaned.count() == len(docs)
    for r in cleaned.collect():
        if (r.doc_id, r.text) not in docs:
            text = next(t for i, t in docs if i == r.doc_id and bad(t))
            n, hit, _ = direct(text, items)
            assert len(words(r.text)) == n - hit


def test_empty_tables(spark):
    docs, _, d, b = tables(spark)
    assert decontaminate.find_passages(d.limit(0), b).count() == 0
    assert decontaminate.decontaminate(d, b.limit(0)).count() == len(docs)
