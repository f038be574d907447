"""Repeated byte strings against a dictionary of all 50-byte strings."""

import random

import numpy as np

from ionospark.llm import suffix_dedup


def direct(docs):
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            if i is not None:
                first[data[at:at + 50]] = min(i, first.get(data[at:at + 50], i))
    out = []
    for i, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if i is not None and first[data[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out, key=str)


def test_removal_equals_a_dictionary_of_strings(spark):
    rng = random.Random(8)
    # made up for the tests: random words with passages of about 50 bytes copied between texts
    say = lambda n: " ".join(rng.choice(["ab", "é", "the", "x" * 9, "\x00", "Zürich"]) + str(rng.randrange(99))
                             for _ in range(n))
    shared = [say(60).encode().decode()[:rng.randint(44, 120)] for _ in range(12)]
    docs = []
    for i in range(80):
        parts = [say(rng.randint(0, 30)) for _ in range(3)] + rng.sample(shared, rng.randint(0, 3))
        rng.shuffle(parts)
        docs.append((i, "".join(parts)))
    docs += [(100, docs[3][1]), (101, docs[3][1] + "!"), (102, None), (103, ""), (104, "a" * 400), (105, "b" + "a" * 130),
             (7, docs[7][1]), (7, docs[9][1]), (None, docs[11][1]), (-5, docs[12][1][40:]), (106, "ab" * 99 + "a" * 51)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, block int")
    got = suffix_dedup.remove_repeated_bytes(df.repartition(3)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == direct(docs)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_bytes(df).count() == 0


def test_only_the_smallest_copy_of_equal_surroundings_is_compared_further():
    body = np.frombuffer(b"q" * 80 + b"z" * 5 + b"q" * 80, np.uint8)
    place, first, last = np.array([30, 115, 31, 115]), np.array([0, 0, 0, 3]), np.array([26, 26, 26, 26])
    context = suffix_dedup.surroundings_of(body, place, first, last)
    later = suffix_dedup.later_copies(context, first, last, np.array([4, 9, 4, 9]))
    assert later.tolist() == [False, True, False, False]
