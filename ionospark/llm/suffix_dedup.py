"""Removing byte strings that an earlier document already has, by induced suffix sorting.

Sorting every suffix of a corpus would move each byte many times, so the text
is first reduced to places that can repeat. In every 50 bytes, the 24-byte
string of smallest hash is an anchor; equal strings have equal anchors. Only
anchors that occur twice keep their surroundings, which are dealt into shards by
anchor, so that all occurrences of a string meet in one shard, at one offset.

A shard's suffixes are sorted by induction, from the last column to the first:
the order at one offset, partitioned by the byte before it, is the order there,
and the common-prefix lengths of neighbours are carried along. Neighbours that
share 50 bytes form a class, whose smallest document keeps the string. Shards
that wait their turn lie in Spark's shuffle files, so the corpus may be far
larger than memory while a task holds one shard.

Where documents of one block have equal surroundings, only the smallest of them
enters the shard; the others repeat it whatever the rest of the corpus holds. A
passage that very many documents share so costs its shard a row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import BASE, mix, text_bytes
from .packing import by_value, squeeze, squeeze_ints, unsqueeze, unsqueeze_ints
from .tables import keep, partitions
from .words import text_chunks

LENGTH = 50
ANCHOR = 24
OFFSETS = LENGTH - ANCHOR + 1  # places of an anchor in a string
WIDTH = 2 * LENGTH - ANCHOR  # bytes around an anchor that a string with it can cover
BLOCK_BYTES = 4_000_000
SHARDS_PER_PARTITION = 8
SLICE_ANCHORS = 400_000  # anchors whose surroundings are held at a time


def _sliding(values: np.ndarray, n: int, best: np.ufunc) -> np.ndarray:
    """The best of each n consecutive values."""
    have = 1
    while 2 * have <= n:
        values, have = best(values[:-have], values[have:]), 2 * have
    return best(values[:len(values) - (n - have)], values[n - have:]) if have < n else values


def anchors(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of 50 bytes within a text: place, hash, text number, first and last string with it.

    The first and last string count from 0, the string that ends with the anchor.
    """
    none = np.empty(0, np.int64)
    if len(body) < LENGTH:
        return none, none.astype(np.uint64), none, none, none
    size = len(body) - ANCHOR + 1
    eight = mix(np.ndarray(len(body) - 7, "<u8", np.ascontiguousarray(body), strides=(1,)).copy())
    hashes = eight[:size] + eight[8:8 + size] * np.uint64(BASE) + eight[16:16 + size] * np.uint64(BASE * BASE % (1 << 64))
    hashes = mix(hashes)
    least = _sliding(hashes, OFFSETS, np.minimum)
    # a place is chosen if it is the smallest of some window: the largest of its windows' minima equals it
    edge = np.zeros(OFFSETS - 1, np.uint64)
    place = np.flatnonzero(_sliding(np.r_[edge, least, edge], OFFSETS, np.maximum) == hashes)
    text = np.searchsorted(offsets, place, "right") - 1
    first = np.maximum(0, offsets[text] - (place - OFFSETS + 1))
    last = np.minimum(OFFSETS - 1, offsets[text + 1] - LENGTH - (place - OFFSETS + 1))
    use = first <= last
    return tuple(x[use] for x in (place, hashes[place], text, first, last))


def surroundings_of(body: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The bytes around each anchor, a row each, with zeros for what no string of its text covers."""
    padded = np.r_[np.zeros(OFFSETS, np.uint8), body, np.zeros(WIDTH, np.uint8)]
    context = padded[place[:, None] + 1 + np.arange(WIDTH)]
    cut = np.flatnonzero((first > 0) | (last < OFFSETS - 1))
    column = np.arange(WIDTH)
    context[cut] *= (column >= first[cut, None]) & (column < last[cut, None] + LENGTH)
    return context


def later_copies(context: np.ndarray, first: np.ndarray, last: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document here has the same surroundings and the same strings in them."""
    whole = np.zeros((len(context), -(-(WIDTH + 2) // 8) * 8), np.uint8)
    whole[:, :WIDTH], whole[:, WIDTH], whole[:, WIDTH + 1] = context, first, last
    words = whole.view(np.uint64)
    factors = np.cumprod(np.full(words.shape[1], BASE, np.uint64))
    order = np.argsort((words * factors).sum(axis=1, dtype=np.uint64), kind="stable")
    words = words[order]
    starts = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]).any(axis=1)])
    lowest = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.r_[starts, len(docs)]))
    later = np.empty(len(docs), bool)
    later[order] = docs[order] > lowest
    return later


def earlier_strings(context: np.ndarray, docs: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each row of bytes, a bit for each offset whose 50 bytes a row of a smaller document has there too."""
    n = len(context)
    order, common = np.arange(n), np.zeros(n, np.uint8)  # of suffixes: their rows, and what each shares with the last
    found = np.zeros(n, np.uint32)
    columns = np.ascontiguousarray(context.T)
    for column in range(WIDTH - 1, -1, -1):
        byte = columns[column][order]
        move = np.argsort(byte, kind="stable")
        table = [common]  # minima of 1, 2, 4... values, to find what rows share that were not neighbours
        while 2 << len(table) - 1 <= n:
            half = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        at, to = move[:-1] + 1, move[1:] + 1
        same = byte[move[1:]] == byte[move[:-1]]
        at, to = at[same], to[same]
        level = np.frexp((to - at).astype(np.float64))[1] - 1
        least = np.empty(len(at), np.uint8)
        for i, own in by_value(level):
            least[own] = np.minimum(table[i][at[own]], table[i][to[own] - (1 << i)])
        order, common = order[move], np.zeros(n, np.uint8)
        common[1:][same] = np.minimum(least, LENGTH - 1) + 1
        if column < OFFSETS:
            starts = np.flatnonzero(common < LENGTH)  # classes of equal strings
            inside = (first[order] <= column) & (last[order] >= column)
            doc = np.where(inside, docs[order], np.iinfo(np.int64).max)
            lowest = np.repeat(np.minimum.reduceat(doc, starts), np.diff(np.r_[starts, n]))
            found[order[inside & (doc > lowest)]] |= np.uint32(1 << column)
    return found


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of 50 bytes that a document with a smaller id has too.

    Texts are judged as UTF-8 bytes and as they came, not as what is left of
    them. Returns one row per input row: the id column (a whole number),
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (the remaining bytes, which may cut a character). Null and empty texts have
    no bytes. Rows with the same id are no earlier than each other; a row with a
    null id stays whole and takes nothing from others. Other columns are ignored.
    """
    n_shards = partitions(docs.sparkSession) * SHARDS_PER_PARTITION

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in text_chunks(batch.column(1), BLOCK_BYTES):
                body, offsets = text_bytes(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([batch.column(0).slice(at, len(texts)).to_pylist()], pa.list_(pa.int64())),
                     pa.array([offsets.tobytes()]), pa.array([squeeze(body.tobytes())])],
                    ["block", "ids", "offsets", "body"])
                number, at = number + 1, at + len(texts)

    blocks = keep(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        block, "block long, ids array<long>, offsets binary, body binary"), "text-blocks")

    def places(row: dict) -> tuple:
        """A block's bytes, its documents' ids, its anchors of documents with an id, and the shard of each."""
        body, offsets = np.frombuffer(unsqueeze(row["body"]), np.uint8), np.frombuffer(row["offsets"], np.int64)
        own = anchors(body, offsets)
        known = np.array([i is not None for i in row["ids"]])[own[2]] if len(own[2]) else np.empty(0, bool)
        own = tuple(x[known] for x in own)
        ids = np.array([i or 0 for i in row["ids"]], np.int64)
        return body, ids, own, (own[1] % np.uint64(n_shards)).astype(np.int64)

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, _, own, shard = places(row)
                short = (own[1] >> np.uint64(32)).astype(np.uint32)
                rows = [(row["block"], s, short[at].tobytes()) for s, at in by_value(shard)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                     ["block", "shard", "hashes"])

    def find_repeated(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(h, np.uint32) for h in table["hashes"].to_pylist()]
        hashes = np.concatenate(lists)
        order = np.argsort(hashes, kind="stable")
        same = np.diff(hashes[order]) == 0
        twice = np.empty(len(hashes), bool)
        twice[order] = np.r_[False, same] | np.r_[same, False]
        ends = np.cumsum([len(h) for h in lists])
        marks = [np.packbits(twice[e - len(h):e]).tobytes() for h, e in zip(lists, ends, strict=True)]
        return pa.table({"block": table["block"], "shard": table["shard"], "marks": pa.array(marks, pa.binary())})

    def surroundings(text_side: pa.Table, marks_side: pa.Table) -> pa.Table:
        rows = []
        marks = dict(zip(marks_side["shard"].to_pylist(), marks_side["marks"].to_pylist(), strict=True))
        for row in text_side.to_pylist():
            body, ids, own, shard = places(row)
            repeated = [at[np.unpackbits(np.frombuffer(marks[s], np.uint8), count=len(at)).astype(bool)]
                        for s, at in by_value(shard)]
            repeated = np.concatenate([np.empty(0, np.int64), *repeated])
            for start in range(0, len(repeated), SLICE_ANCHORS):
                at = repeated[start:start + SLICE_ANCHORS]
                place, _, text, first, last = (x[at] for x in own)
                context, docs_of = surroundings_of(body, place, first, last), ids[text]
                later = later_copies(context, first, last, docs_of)
                if later.any():  # all their strings are repeated: settled here, and dealt to any shard to pass through
                    every = (2 << last[later]) - (1 << first[later])
                    rows.append((row["block"], row["block"] % n_shards, squeeze_ints(place[later]), None, None, None,
                                 squeeze_ints(every)))
                left = np.flatnonzero(~later)
                for s, among in by_value(shard[at[left]]):
                    use = left[among]
                    rows.append((row["block"], s, squeeze_ints(place[use]), squeeze(docs_of[use].tobytes()),
                                 np.stack([first[use], last[use]]).astype(np.uint8).tobytes(),
                                 squeeze(context[use].tobytes()), None))
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                    ["block", "shard", "places", "docs", "ends", "context", "found"])

    def sort_shard(table: pa.Table) -> pa.Table:
        settled = table.filter(pc.is_valid(table["found"])).select(["block", "places", "found"])
        table = table.filter(pc.is_null(table["found"]))
        if not len(table):
            return settled
        joined = lambda name, kind: np.frombuffer(b"".join(map(unsqueeze, table[name].to_pylist())), kind)
        docs_of = joined("docs", np.int64)
        ends = np.concatenate([np.frombuffer(e, np.uint8).reshape(2, -1) for e in table["ends"].to_pylist()], axis=1)
        found = earlier_strings(joined("context", np.uint8).reshape(-1, WIDTH), docs_of, *ends.astype(np.int64))
        sizes = [len(e) // 2 for e in table["ends"].to_pylist()]
        cuts = np.cumsum(sizes)
        marks = [squeeze_ints(found[e - n:e].view(np.int32)) for n, e in zip(sizes, cuts, strict=True)]
        sorted_ = pa.table({"block": table["block"], "places": table["places"], "found": pa.array(marks, pa.binary())})
        return pa.concat_tables([settled, sorted_])

    def remove(text_side: pa.Table, found_side: pa.Table) -> pa.Table:
        out = {"id": [], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for row in text_side.to_pylist():
            body, offsets = np.frombuffer(unsqueeze(row["body"]), np.uint8), np.frombuffer(row["offsets"], np.int64)
            change = np.zeros(len(body) + 1, np.int32)
            for places_, found in zip(found_side["places"].to_pylist(), found_side["found"].to_pylist(), strict=True):
                place, marks = unsqueeze_ints(places_), unsqueeze_ints(found)
                for offset in range(OFFSETS):
                    start = place[(marks >> offset) & 1 == 1] - (OFFSETS - 1) + offset
                    change[start] += 1  # a place is in one shard once, so no start repeats here
                    change[start + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            for i, start, end in zip(row["ids"], offsets[:-1], offsets[1:], strict=True):
                own = gone[start:end]
                values = (i, int(end - start), int(own.sum()), int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()),
                          body[start:end][~own].tobytes())
                for name, value in zip(out, values, strict=True):
                    out[name].append(value)
        kinds = [*[pa.int64()] * 4, pa.binary()]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(out.values(), kinds, strict=True)],
                                    [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    marks = (blocks.mapInArrow(list_anchors, "block long, shard long, hashes binary").groupBy("shard")
             .applyInArrow(find_repeated, "block long, shard long, marks binary"))
    found = (blocks.groupBy("block").cogroup(marks.groupBy("block"))
             .applyInArrow(surroundings, "block long, shard long, places binary, docs binary, ends binary, context binary, "
                              "found binary")
             .groupBy("shard").applyInArrow(sort_shard, "block long, places binary, found binary"))
    return (blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        remove, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary"))
