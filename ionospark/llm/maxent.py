"""Scoring texts with a maximum-entropy language model.

The probability of a word is that of its class given the words before it, times
that of the word within its class. Words are classed by their ending. The class
is predicted by a softmax over weights of features: the previous word, the word
before it (a skip) and both their endings together. Every feature has weights
of its own, in a table that is dealt out by feature and grows with the corpus.

A block of documents takes gradient steps from the common weights of its own
features, and the mean change over the blocks that saw a feature gives its next
common weights. The words within a class follow their counts over all training
documents. Counts and weights are joined to each block by word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import mix, word_features
from .packing import by_value, squeeze, squeeze_ints, unsqueeze, unsqueeze_ints
from .tables import keep, partitions
from .words import text_chunks

CLASSES = 32
#: Blocks take turns: those of a later turn start from what the earlier ones learned.
TURNS = 2
#: A gradient step covers so many tokens.
BATCH_TOKENS = 10_000
BLOCK_BYTES = 8_000_000
#: A feature's step counts as if it had been seen so many times more, without an error.
CAUTION = 20
#: Weights travel as multiples of 1 / STEPS.
STEPS = 64
DOCS = -1
END, START, BIAS = np.uint64(0x5EED0FE17D), np.uint64(0), np.uint64(0xB1A5)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of all tokens, and how many each text has; every text ends with a token."""
    words, counts, endings = word_features(texts)
    ends = np.cumsum(counts)
    return np.insert(words, ends, END), np.insert(endings, ends, 0), counts + 1


def classes_of(hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """The classes of words; the end of a text has class 0 to itself."""
    return np.where(hashes == END, 0, 1 + (mix(endings.astype(np.uint64)) % np.uint64(CLASSES - 1)).astype(np.int64))


def context(positions: np.ndarray, endings: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the ending pairs of a block, and the weight rows of each token's features.

    ``positions`` are the tokens' places among the block's distinct words, whose
    endings are given. A block's keys are its words, its pairs, the start of a
    text and the bias. Each has two rows of weights: a word one as previous and
    one as skipped word. The last row is the bias.
    """
    place = np.arange(len(positions)) - np.repeat(np.cumsum(counts) - counts, counts)
    before = lambda values, n, start: np.where(
        place >= n, np.r_[np.full(n, start, values.dtype), values[:-n]][:len(values)], start)
    own = endings[positions].astype(np.uint32)
    pairs, pair = np.unique((before(own, 1, 0) << np.uint32(16)) | before(own, 2, 0), return_inverse=True)
    start = len(endings) + len(pairs)
    rows = np.stack([2 * before(positions, 1, start), 2 * before(positions, 2, start) + 1, 2 * (len(endings) + pair)])
    return mix(pairs.astype(np.uint64) + np.uint64(1 << 40)), rows


def pack(rows: np.ndarray, seed: int | None = None) -> bytes:
    """Rows of weights as compressed bytes; with a seed, rounded up or down at random, so that sums keep their mean."""
    shift = np.float32(0.5) if seed is None else np.random.default_rng(seed).random(rows.shape, np.float32)
    whole = np.clip(np.floor(rows * np.float32(STEPS) + shift), -16_000, 16_000).astype("<i2")
    return squeeze(np.ascontiguousarray(((whole << 1) ^ (whole >> 15)).view(np.uint8).reshape(-1, 2).T).tobytes())


def unpack(data: bytes, width: int) -> np.ndarray:
    whole = np.ascontiguousarray(np.frombuffer(unsqueeze(data), np.uint8).reshape(2, -1).T).view("<u2").ravel()
    return (((whole >> 1).astype("<i2") ^ -(whole & 1).astype("<i2")) / np.float32(STEPS)).reshape(-1, width)


def class_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The softmax over classes of each token's summed feature weights; the last row of weights is the bias."""
    total = weights[features[0]]
    for own in features[1:]:
        total += weights[own]
    total += weights[-1]
    total -= total.max(axis=1, keepdims=True)
    np.exp(total, out=total)
    total /= total.sum(axis=1, keepdims=True)
    return total


def step(weights: np.ndarray, classes: np.ndarray, features: np.ndarray) -> None:
    """One gradient step on a batch of tokens, each feature by its mean error."""
    error = -class_probabilities(weights, features)
    error[np.arange(len(classes)), classes] += 1
    weights[-1] += error.mean(axis=0)
    for own in features:
        order = np.argsort(own, kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(own[order]) > 0])
        n = np.diff(np.r_[cuts, len(order)])
        weights[own[order[cuts]]] += np.add.reduceat(error[order], cuts, axis=0) / (n[:, None] + CAUTION)


def learn(weights: np.ndarray, classes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Change the weights by steps over all tokens; returns each row's change, and 1 for the rows that were seen."""
    own = weights.copy()
    if len(classes) and not own[-1].any():  # start from the classes' own frequencies
        own[-1] = np.log((np.bincount(classes, minlength=CLASSES) + 0.5) / len(classes))
    for start in range(0, len(classes), BATCH_TOKENS):
        step(own, classes[start:start + BATCH_TOKENS], features[:, start:start + BATCH_TOKENS])
    seen = np.zeros((len(own), 1), np.float32)
    seen[features.ravel()] = 1
    seen[-1] = len(classes) > 0
    return np.hstack([own - weights, seen])


def common_weights(places: list[np.ndarray], changes: list[tuple[int, int, bytes]], n: int) -> np.ndarray:
    """Weights of n keys: the mean change of each turn over the blocks that saw the row.

    ``places`` are the keys of each block, and ``changes`` the turn, the block's
    number in ``places`` and the packed changes.
    """
    weights = np.zeros((n, 2, CLASSES), np.float32)
    for turn in range(TURNS):
        total = np.zeros((n, 2, CLASSES + 1), np.float32)
        for of, i, change in changes:
            if of == turn:
                total[places[i]] += unpack(change, CLASSES + 1).reshape(-1, 2, CLASSES + 1)
        weights += total[..., :-1] / np.maximum(total[..., -1:], 1)
    return weights


def score_texts(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probabilities of whole texts, by this model and by plain word counts.

    ``training`` names a boolean column: the model learns from the rows where it
    is true. Returns one row per input row: the id column, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 by counts, one added to each) and ``score`` (log10 by
    the model). Null and empty texts are their end alone. Repeated rows count
    each time; null ids are allowed, and other columns are ignored.
    """
    n_parts = partitions(docs.sparkSession) * 4
    id_type = docs.schema[id_col].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        n = 0
        for batch in batches:
            at = 0
            for texts in text_chunks(batch.column(1), BLOCK_BYTES):
                hashes, endings, lengths = tokens(texts)
                learned = batch.column(2).slice(at, len(texts)).fill_null(False).to_numpy(zero_copy_only=False)
                distinct, first, positions = np.unique(hashes, return_index=True, return_inverse=True)
                endings = endings[first]
                pairs, features = context(positions, endings, lengths)
                keys = np.r_[distinct, pairs, START, BIAS]
                classes = np.zeros(len(keys), np.uint8)
                classes[:len(distinct)] = classes_of(distinct, endings)
                counts = np.bincount(positions, np.repeat(learned, lengths), len(keys)).astype(np.int64)
                part = (keys % np.uint64(n_parts)).astype(np.int32)
                block, turn = (task << 32) + n, (task + n) % TURNS
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "turn": turn, "part": DOCS, "ids": batch.column(0).slice(at, len(texts)).to_pylist(),
                    "lengths": lengths.astype(np.int32).tobytes(), "positions": squeeze_ints(positions),
                    "parts": squeeze_ints(part), "endings": squeeze(endings.astype("<u2").tobytes()),
                    "learned": learned.tobytes()}], schema)
                change = None
                if turn == 0:
                    change = change_of(np.zeros((2 * len(keys), CLASSES), np.float32), classes[positions], features,
                                       np.repeat(learned, lengths))
                for p, own in by_value(part):
                    yield pa.RecordBatch.from_pylist([{
                        "block": block, "turn": turn, "part": p, "hashes": keys[own].tobytes(),
                        "counts": squeeze_ints(counts[own]), "classes": classes[own].tobytes(),
                        "change": None if change is None else pack(change[own], block + p)}], schema)
                n, at = n + 1, at + len(texts)

    def change_of(weights: np.ndarray, classes: np.ndarray, features: np.ndarray, learned: np.ndarray) -> np.ndarray:
        """What a block's training tokens change, by key."""
        return learn(weights, classes[learned].astype(np.int64), features[:, learned]).reshape(-1, 2, CLASSES + 1)

    schema = pa.schema([("block", pa.int64()), ("turn", pa.int32()), ("part", pa.int32()),
                        ("ids", pa.list_(docs.select(id_col).limit(0).toArrow().schema[0].type)),
                        *((name, pa.binary()) for name in ("lengths", "positions", "parts", "endings", "learned",
                                                           "hashes", "counts", "classes", "change"))])
    blocks = keep(docs.select(id_col, text_col, training).mapInArrow(
        split, f"block long, turn int, part int, ids array<{id_type}>, lengths binary, positions binary, parts binary, "
               "endings binary, learned binary, hashes binary, counts binary, classes binary, change binary"),
        "scored-blocks")
    texts, keyed = blocks.where(F.col("part") == DOCS), blocks.where(F.col("part") != DOCS).select(
        "block", "turn", "part", "hashes", "counts", "classes", "change")

    def total(turn: int | None) -> Callable[[pa.Table], pa.Table]:
        """Counts and weights over all blocks for the keys of each block, or of one turn's, and totals by class."""
        def of_part(table: pa.Table) -> pa.Table:
            rows = table.to_pylist()
            own = [r for r in rows if r["hashes"] is not None]
            hashes = [np.frombuffer(r["hashes"], np.uint64) for r in own]
            distinct, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            counts = np.bincount(place, np.concatenate([unsqueeze_ints(r["counts"]) for r in own]),
                                 len(distinct)).astype(np.int64)
            classes = np.frombuffer(b"".join(r["classes"] for r in own), np.uint8)[first]
            sums = np.stack([np.bincount(classes, counts, CLASSES), np.bincount(classes, counts > 0, CLASSES)])
            places = np.split(place, np.cumsum([len(h) for h in hashes])[:-1])
            number = {r["block"]: i for i, r in enumerate(own)}
            weights = common_weights(places, [(r["turn"], number[r["block"]], r["change"]) for r in rows
                                              if r["change"] is not None], len(distinct))
            out = [{"block": r["block"], "part": r["part"], "classes": r["classes"],
                    "counts": squeeze_ints(counts[at]), "weights": pack(weights[at]), "sums": None}
                   for r, at in zip(own, places, strict=True) if turn is None or r["turn"] == turn]
            if out:
                out[0]["sums"] = sums.astype(np.int64).ravel().tolist()
            return pa.Table.from_pylist(out, pa.schema([
                ("block", pa.int64()), ("part", pa.int32()), ("classes", pa.binary()), ("counts", pa.binary()),
                ("weights", pa.binary()), ("sums", pa.list_(pa.int64()))]))
        return of_part

    def joined(row: dict, side: pa.Table) -> tuple[np.ndarray, ...]:
        """A block's counts, classes and weights by key, and its tokens' lengths, positions and features."""
        side = side.sort_by("part")
        order = np.argsort(unsqueeze_ints(row["parts"]), kind="stable")
        counts, classes = np.empty((2, len(order)), np.int64)
        counts[order] = np.concatenate([unsqueeze_ints(c) for c in side["counts"].to_pylist()])
        classes[order] = np.frombuffer(b"".join(side["classes"].to_pylist()), np.uint8)
        weights, at = np.empty((len(order), 2 * CLASSES), np.float32), 0
        for packed in side["weights"]:
            own = unpack(packed.as_py(), 2 * CLASSES)
            weights[order[at:at + len(own)]] = own
            at += len(own)
        positions, lengths = unsqueeze_ints(row["positions"]), np.frombuffer(row["lengths"], np.int32).astype(np.int64)
        features = context(positions, np.frombuffer(unsqueeze(row["endings"]), "<u2"), lengths)[1]
        return counts, classes, weights.reshape(-1, CLASSES), lengths, positions, features

    def train(docs_side: pa.Table, words_side: pa.Table) -> pa.Table:
        row = docs_side.to_pylist()[0]
        _, classes, weights, lengths, positions, features = joined(row, words_side)
        change = change_of(weights, classes[positions], features,
                           np.repeat(np.frombuffer(row["learned"], bool), lengths))
        return pa.Table.from_pylist([
            {"block": row["block"], "turn": row["turn"], "part": p, "change": pack(change[own], row["block"] + p)}
            for p, own in by_value(unsqueeze_ints(row["parts"]))],
            pa.schema([schema.field(c) for c in ("block", "turn", "part", "change")]))

    dealt = "block long, part int, classes binary, counts binary, weights binary, sums array<long>"
    for turn in range(1, TURNS):
        start = keyed.groupBy("part").applyInArrow(total(turn), dealt).drop("sums")
        changes = keep(texts.where(F.col("turn") == turn).groupBy("block").cogroup(start.groupBy("block")).applyInArrow(
            train, "block long, turn int, part int, change binary"), "weight-changes")
        keyed = keyed.unionByName(changes, allowMissingColumns=True)
    words = keep(keyed.groupBy("part").applyInArrow(total(None), dealt), "word-counts")
    sums = words.where(F.col("sums").isNotNull()).select(F.posexplode("sums").alias("i", "n")).groupBy("i").agg(
        F.sum("n")).collect()
    n_class, v_class = np.zeros(2 * CLASSES, np.int64).reshape(2, -1)
    for i, n in sums:
        (n_class if i < CLASSES else v_class)[i % CLASSES] = n
    n_all, v_all = int(n_class.sum()), int(v_class.sum())

    def finish(docs_side: pa.Table, words_side: pa.Table) -> pa.Table:
        counts, classes, weights, lengths, positions, features = joined(docs_side.to_pylist()[0], words_side)
        by_class = np.empty(len(positions))
        for start in range(0, len(positions), BATCH_TOKENS):
            own = slice(start, start + BATCH_TOKENS)
            p = class_probabilities(weights, features[:, own])
            by_class[own] = np.log10(np.maximum(p[np.arange(len(p)), classes[positions[own]]], 1e-30))
        starts = np.cumsum(lengths) - lengths
        of_text = lambda values: np.add.reduceat(values[positions], starts)
        log_count = np.log10(counts + 1)
        within = log_count - np.log10(n_class + v_class + 1)[classes]
        return pa.Table.from_arrays([
            docs_side["ids"].combine_chunks().flatten(), pa.array(lengths), pa.array(of_text((counts > 0).astype(np.int64))),
            pa.array([n_all] * len(lengths), pa.int64()), pa.array(of_text(log_count - math.log10(n_all + v_all + 1))),
            pa.array(np.add.reduceat(by_class, starts) + of_text(within))],
            [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (texts.select("block", "ids", "lengths", "positions", "parts", "endings").groupBy("block")
            .cogroup(words.drop("sums").groupBy("block")).applyInArrow(
                finish, f"`{id_col}` {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, "
                        "score double"))
