"""Removing runs of lines that an earlier document already has.

Every line is hashed. The shortest runs of lines with at least ``min_words``
words, from each line on and up to each line, are a document's windows. Every
longer run is covered by windows inside it, so the lines to delete are those of
all windows whose lines stand at an earlier place too. A window is found by the
hash of all its lines: a common short line in it leads to no other place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import BASE, mix
from .tables import free_name, keep

MIN_WORDS = 25


def line_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the number of words of every line."""
    lines = text.split("\n")
    hashes = b"".join(hashlib.blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest() for line in lines)
    return np.frombuffer(hashes, "<u8"), np.array([len(line.split()) for line in lines], np.int64)


def windows(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs with min_words words that begin or end at each line."""
    before = np.r_[0, np.cumsum(words)]
    n = len(words)
    ends = np.searchsorted(before, before[:-1] + min_words)
    starts = np.searchsorted(before, before[1:] - min_words, "right") - 1
    ahead, back = np.flatnonzero(ends <= n), np.flatnonzero(starts >= 0)
    both = np.unique(np.r_[ahead * (n + 1) + ends[ahead], starts[back] * (n + 1) + back + 1])
    return both // (n + 1), both % (n + 1)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the lines of each window, in their order."""
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), base, np.uint64)])
                for base in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.r_[np.uint64(0), np.cumsum(hashes * up[:-1])]
    return mix((sums[ends] - sums[starts]) * down[starts])


def merge(runs: list[dict]) -> list[dict]:
    """The same lines as few runs in ascending order."""
    out: list[dict] = []
    for run in sorted(runs, key=lambda r: r["start"]):
        if out and run["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], run["end"])
        else:
            out.append(dict(run))
    return out


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
                  ) -> DataFrame:
    """The line runs of each document that repeat an earlier place: the id, and ``runs`` of start and end lines.

    Places are ordered by id, then line, so a run repeated within one document
    is found too. Documents without a repeated run have no row.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in zip(*(_slices(batch.column(i)) for i in range(2)), strict=True):
                hashes, words = zip(*(line_hashes(t.as_py()) for t in texts), strict=True)
                found = [windows(w, min_words) for w in words]
                starts, ends = (np.concatenate(c) for c in zip(*found, strict=True))
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                begin = np.cumsum([0, *map(len, words)])[rows]  # where each window's document begins among all lines
                keys = window_hashes(np.concatenate(hashes), begin + starts, begin + ends)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows)), pa.array(keys.view(np.int64)), pa.array(starts.astype(np.int32)),
                     pa.array(ends.astype(np.int32))], ["id", "hash", "start", "end"])

    id_type = docs.schema[id_col].dataType.simpleString()
    places = keep(docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, text_col)
                  .mapInArrow(split, f"id {id_type}, hash long, start int, end int"), "line-windows")
    first = keep(places.groupBy("hash").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n"))
                 .where("n > 1").select("hash", F.col("first.id").alias("src"), F.col("first.start").alias("src_start")),
                 "repeated-windows")

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def merged(runs: pa.Array) -> pa.Array:
        return pa.array([merge(r) for r in runs.to_pylist()], pa.list_(pa.struct([("start", pa.int32()),
                                                                                  ("end", pa.int32())])))

    return (places.join(first, "hash").where("id != src OR start != src_start")
            .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
            .select(F.col("id").alias(id_col), merged("runs").alias("runs")))


def _slices(column: pa.Array, rows: int = 500) -> Iterator[pa.Array]:
    return (column.slice(i, rows) for i in range(0, len(column), rows))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text",
                          drop_emptied: bool = True) -> DataFrame:
    """Delete repeated runs of lines from all but the first place that has them.

    A run needs at least ``min_words`` words; shorter repeated lines stay. All
    columns and other texts stay as they are. A document whose lines all go is
    dropped, or kept with an empty text without ``drop_emptied``. Rows with a
    null id or text take no part and stay; rows that share an id count as one
    place, so they keep what they have in common.
    """
    own_id, own_runs, lines = (free_name(docs, n) for n in ("id_with_runs", "repeated_runs", "kept_lines"))
    runs = repeated_runs(docs, min_words, id_col, text_col).select(
        F.col(id_col).alias(own_id), F.col("runs").alias(own_runs))
    kept = F.expr(f"""filter(split(`{text_col}`, '\\n', -1), (line, i) ->
        NOT exists({own_runs}, r -> i >= r.start AND i < r.end))""")
    out = docs.join(runs, F.col(id_col) == F.col(own_id), "left").withColumn(
        lines, F.when(F.col(own_runs).isNotNull(), kept))
    if drop_emptied:
        out = out.where(F.col(lines).isNull() | (F.size(lines) > 0))
    return out.withColumn(text_col, F.when(F.col(lines).isNull(), F.col(text_col))
                          .otherwise(F.array_join(lines, "\n"))).select(*docs.columns)
