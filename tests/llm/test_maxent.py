"""The language model: exact counts, probabilities that sum to one, and better held-out scores than counts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ionospark.llm import maxent

# made up for the tests: two kinds of texts whose words end differently
ENDINGS = [["the", "ing", "of", "ly"], ["ung", "keit", "der", "ß"]]


def text(rng):
    ends = rng.choice(ENDINGS)
    return " ".join(rng.choice("ABCdefgh") * rng.randint(0, 3) + rng.choice(ends) for _ in range(rng.randint(5, 80)))


def tokens_of(t):
    words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    return [*words, None]


def test_scores(spark):
    rng = random.Random(9)
    rows = [(i, text(rng)) for i in range(4000)]
    rows += [(5000, None), (5001, ""), (5002, "unseen Wörter x"), (None, "der der"), (5, rows[5][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "learn", F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True))).withColumn("score", F.lit("x"))
    got = maxent.score_texts(df, "learn").collect()
    counts = Counter(w for i, t in rows if i is None or i % 7 != 2 for w in tokens_of(t))
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(i), len(tokens_of(t)), sum(counts[w] > 0 for w in tokens_of(t)), n,
                   round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens_of(t)), 6)) for i, t in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    held = [r for r in got if r.doc_id is not None and r.doc_id < 4000 and r.doc_id % 7 == 2]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)
    assert all(r.score < 0 for r in got)


def test_class_probabilities_sum_to_one():
    hashes, endings, counts = maxent.tokens(pa.array(["a b c", None, "d"]))
    classes = maxent.classes_of(hashes, endings)
    assert counts.tolist() == [4, 1, 2] and (classes[[3, 4, 6]] == 0).all() and (classes[[0, 1, 2, 5]] > 0).all()
    distinct, first, positions = np.unique(hashes, return_index=True, return_inverse=True)
    pairs, features = maxent.context(positions, endings[first], counts)
    weights = np.random.default_rng(0).normal(size=(2 * (len(distinct) + len(pairs) + 2), maxent.CLASSES)).astype(np.float32)
    assert np.allclose(maxent.class_probabilities(weights, features).sum(axis=1), 1, atol=1e-5)


def test_every_word_has_weights_of_its_own():
    words = [f"w{i}" for i in range(40_000)]
    hashes, endings, counts = maxent.tokens(pa.array([" ".join(words)]))
    distinct, first, positions = np.unique(hashes, return_index=True, return_inverse=True)
    _, (previous, skipped, pair) = maxent.context(positions, endings[first], counts)
    assert len(np.unique(previous)) == len(words) + 1 and len(np.unique(skipped)) == len(words)
    assert not {*previous} & {*skipped} and not {*pair} & {*previous, *skipped}


def test_a_change_is_the_mean_over_the_blocks_that_saw_the_feature():
    change = np.zeros((3, 2, maxent.CLASSES + 1), np.float32)
    change[0, 0, [5, -1]] = 0.5, 1
    change[1, 1, [7, -1]] = -2, 1
    packed = maxent.pack(change, 1)
    assert (maxent.unpack(packed, maxent.CLASSES + 1).reshape(change.shape) == change).all()
    none = maxent.pack(np.zeros_like(change))
    weights = maxent.common_weights([np.array([0, 1, 2]), np.array([1, 3, 4])], [(0, 0, packed), (0, 1, none), (1, 1, packed)], 5)
    want = np.zeros_like(weights)
    want[0, 0, 5], want[1, 1, 7], want[1, 0, 5], want[3, 1, 7] = 0.5, -2, 0.5, -2
    assert (weights == want).all()


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, learn boolean")
    assert maxent.score_texts(df, "learn").count() == 0
