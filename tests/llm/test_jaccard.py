"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from ionospark.llm import jaccard

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def direct(docs):
    sets = [shingles(t) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((docs[i][0] for i in range(len(docs)) if group[i] == g and docs[i][0] is not None), default=None)
             for g in group}
    return sorted(((d[0], len(s), least[g]) for d, s, g in zip(docs, sets, group, strict=True)), key=str)


def corpus(seed):
    # made up for the tests: texts of random words, with copies edited a little or a lot, in chains
    rng = random.Random(seed)
    word = lambda: rng.choice("Ab cd é fg hij k lm".split()) + str(rng.randrange(40))
    texts = []
    for _ in range(25):
        words = [word() for _ in range(rng.choice([1, 3, 5, 8, 30, 60, 150]))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 2, 12])):
            if rng.random() < 0.5:
                words = texts[-1].split()
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                words[rng.randrange(len(words))] = word()
            texts.append("\n".join(words).upper() if rng.random() < 0.2 else "  ".join(words))
    texts += [None, "", " \t ", texts[0], texts[5].upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_all_pairs(spark):
    docs = [(i + 1000 * seed, f"s{seed} {t}" if t and len(t) > 40 else t) for seed in range(3) for i, t in corpus(seed)]
    docs += [(5, docs[5][1]), (None, docs[7][1]), (None, "alone with no id, at all")]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n int")
    got = sorted((tuple(r) for r in jaccard.similar_groups(df).collect()), key=str)
    assert got == direct(docs)
    kept = jaccard.keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in got} | {None}


def test_a_text_without_an_id_links_its_neighbours(spark):
    # made up for the tests: the first and last text share too little, but each enough with the one between them
    part = lambda start: " ".join(f"w{i}" for i in range(start, start + 104))
    docs = [(1, part(0)), (None, part(10)), (2, part(20)), (3, "something else entirely in this text")]
    got = jaccard.similar_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.component_id) for r in got.collect()), key=str) == [(1, 1), (2, 1), (3, 3), (None, 1)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.similar_groups(df).count() == 0
