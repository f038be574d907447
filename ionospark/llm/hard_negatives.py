"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

An exact search for large inner products by coordinate pruning. Rows lie in
length buckets, which hold a sorted list for each coordinate. What an anchor
still looks for sets the cosine that a row of the bucket needs. That cosine
leaves each coordinate a feasible range: a row outside the ranges of the
anchor's largest coordinates can't score enough. Only rows inside all of them
are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lattice_dedup import matrix, usable_vectors
from .tables import keep

#: Rows and anchors that one task compares at a time, and rows of a length bucket.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 2048
BUCKET_ROWS = 1024
#: An anchor's largest coordinates, whose feasible ranges are looked up.
FOCUS = 4


class LengthBucket:
    """Rows of similar length with sorted coordinate lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        self.ids, self.labels, self.x = ids, labels, x
        length = np.sqrt((x * x).sum(axis=1))
        self.longest = length.max()
        self.direction = x / np.maximum(length, 1e-300)[:, None]
        self.order = np.argsort(self.direction, axis=0)
        self.sorted = np.take_along_axis(self.direction, self.order, axis=0)

    def candidates(self, direction: np.ndarray, length: float, least: float) -> np.ndarray:
        """The rows whose product with an anchor may reach ``least``."""
        if least <= 0:
            return np.arange(len(self.ids))
        cosine = least / max(length * self.longest, 1e-300) - 1e-9
        if cosine > 1:
            return np.empty(0, np.int64)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        q = direction[focus]
        side = np.sqrt(max(0.0, 1 - cosine * cosine) * np.maximum(0, 1 - q * q))
        low = np.where(q <= -cosine, -1, q * cosine - side) - 1e-9
        high = np.where(q >= cosine, 1, q * cosine + side) + 1e-9
        first = [np.searchsorted(self.sorted[:, f], a, "left") for f, a in zip(focus, low, strict=True)]
        last = [np.searchsorted(self.sorted[:, f], b, "right") for f, b in zip(focus, high, strict=True)]
        shortest = int(np.argmin(np.subtract(last, first)))
        rows = self.order[first[shortest]:last[shortest], focus[shortest]]
        if len(rows) == len(self.ids):
            return rows
        values = self.direction[rows][:, focus]
        return rows[((values >= low) & (values <= high)).all(axis=1)]


def whole_numbers(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    """Components as whole numbers, in doubles while all products stay exact there and else in 64-bit integers."""
    x = np.floor(scale * matrix(column))
    return x if not len(x) or np.abs(x).max() ** 2 * x.shape[1] < 2 ** 53 else x.astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]


class Shortlist:
    """The k best rows so far for one anchor, among scores of at most ``most`` and at least ``least``."""

    def __init__(self, k: int, least: float = -np.inf, most: float = np.inf):
        self.k, self.least, self.most = k, least, most
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def needs(self) -> float:
        return self.least if len(self.ids) < self.k else max(self.least, self.scores[-1])

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.needs()) & (scores <= self.most)
        if fits.any():
            ids, scores = np.r_[self.ids, ids[fits]], np.r_[self.scores, scores[fits]]
            order = best(ids, scores, self.k)
            self.ids, self.scores = ids[order], scores[order]


def search(anchors: pa.Table, rows: pa.Table, scale: float, same_label: bool,
           lists: Callable[[int], list[Shortlist]]) -> Iterator[tuple[int, Shortlist]]:
    """Fill each anchor's shortlists from the rows, bucket by bucket from the longest ones on."""
    if not len(anchors) or not len(rows):
        return
    x, a = whole_numbers(rows["vector"], scale), whole_numbers(anchors["vector"], scale)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    order = np.argsort(-(x.astype(np.float64) ** 2).sum(axis=1), kind="stable")
    buckets = [LengthBucket(ids[part], labels[part], x[part]) for part in np.split(
        order, range(BUCKET_ROWS, len(order), BUCKET_ROWS))]
    lengths = np.sqrt((a.astype(np.float64) ** 2).sum(axis=1))
    for i in range(len(a)):
        wanted = lists(i)
        if not wanted:
            continue
        direction = a[i] / max(lengths[i], 1e-300)
        for bucket in buckets:
            near = bucket.candidates(direction, lengths[i], min(w.needs() for w in wanted))
            near = near[(bucket.labels[near] == own_labels[i]) == same_label]
            near = near[bucket.ids[near] != own_ids[i]]
            if len(near):
                scores = (bucket.x[near] @ a[i]).astype(np.int64)
                for shortlist in wanted:
                    shortlist.add(bucket.ids[near], scores)
        yield from ((i, w) for w in wanted if len(w.ids))


def mine(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 5,
         least_percent: int = 80, scale: float = 256, id_col: str = "vec_id", label_col: str = "label",
         vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its best positives, the hardest rows of another label.

    Components count as ``floor(scale * x)``, and scores are exact whole inner
    products, which must fit 64 bits. An anchor's positives are the
    ``n_positives`` other rows of its label with the highest scores. A negative
    of a positive scores at most as high, and at least ``least_percent``
    percent of that; the ``n_negatives`` highest are returned. Ties go to
    smaller ids. Fewer rows are returned where there are no more.

    ``anchors`` holds the ids (whole numbers) of the rows to search for; ids
    without a row give nothing. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label, and vectors that are null, of another length
    than most, or hold null or non-finite components take no part. Zero vectors
    do. Of rows that share an id only the smallest by label and vector counts.
    Other columns are ignored.
    """
    labels = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    rows, usable = usable_vectors(labels.withColumn("id", F.struct("id", "label")), "id", "v", zeros=True)
    rows = (rows.where(usable).select(F.col("id.id").cast("long").alias("id"), F.col("id.label").cast("long").alias("label"),
                                      "vector")
            .where("id IS NOT NULL AND label IS NOT NULL")
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    rows = keep(rows, "labelled-vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    n_blocks = -(-rows.count() // BLOCK_ROWS) or 1
    blocks = keep(rows.repartitionByRange(n_blocks, length, "id").withColumn("block", F.spark_partition_id()), "blocks")
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    asked = keep(blocks.join(anchors.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
                 .drop("block"), "anchors")
    n_groups = -(-asked.count() // BLOCK_ANCHORS) or 1

    def compared(asked: DataFrame, columns: list[str], task: Callable, schema: str) -> DataFrame:
        """Every group of anchors with every block of rows."""
        left = asked.select(
            F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int").alias("group"),
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), *columns).toDF("group", "block", *columns)
        right = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group"), "block", "id", "label",
                              "vector").toDF("group", "block", "id", "label", "vector")
        return left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(task, schema)

    def table(asked: pa.Table, found: list[tuple[int, Shortlist]], names: list[str]) -> pa.Table:
        sizes = [len(w.ids) for _, w in found]
        joined = lambda parts: np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)
        own = asked["id"].to_numpy()[np.repeat([i for i, _ in found], sizes).astype(np.int64)]
        limits = np.repeat([int(w.most) if np.isfinite(w.most) else 0 for _, w in found], sizes).astype(np.int64)
        columns = [own, limits, joined(w.ids for _, w in found), joined(w.scores for _, w in found)]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})

    def find_positives(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = list(search(asked, rows, scale, True, lambda i: [Shortlist(n_positives)]))
        return table(asked, found, ["anchor_id", "limit", "positive_id", "positive_score"]).drop(["limit"])

    def find_negatives(asked: pa.Table, rows: pa.Table) -> pa.Table:
        scores = asked["scores"].to_pylist()
        found = list(search(asked, rows, scale, False, lambda i: [
            Shortlist(n_negatives, -(-least_percent * s // 100), s) for s in scores[i]]))
        return table(asked, found, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = keep(compared(asked, ["id", "label", "vector"], find_positives,
                              "anchor_id long, positive_id long, positive_score long")
                     .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= n_positives)
                     .drop("place"), "positives")
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    by_band = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    negatives = (compared(asked.join(scores, "id"), ["id", "label", "vector", "scores"], find_negatives,
                          "anchor_id long, positive_score long, negative_id long, negative_score long")
                 .withColumn("rank", F.row_number().over(by_band)).where(F.col("rank") <= n_negatives))
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
