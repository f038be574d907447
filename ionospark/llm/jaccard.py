"""Documents that share most of their five-word shingles, and the groups their links form.

An exact set similarity join at Jaccard similarity 0.75 that skips by set relations:

* Equal sets are one set, with the answers of one.
* Index lists first only count: how many of a set's shingles occur in another
  set at all bounds its overlap with any partner, so most sets never need an
  index entry, and list entries whose size rules a pair out are skipped.
* In an index list, the set with the fewest shingles of its own is compared
  with the others first. What links to it is one group. Answers of the others
  derive from theirs: two sets share at most what both share with the leading
  set, and what either has outside it, which rules most pairs out unread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import mix, word_hashes
from .tables import free_name, keep, partitions
from .words import text_chunks

SHINGLE_WORDS = 5
#: Linked sets share each of their smallest shingles with probability 0.75 or more, so they miss a common one among
#: so many with probability 0.25 ** 24, below that of a hash collision.
INDEXED = 24
GROUPS_PER_PARTITION = 4


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, ascending within a text; how many each has; a key for each set.

    A text of fewer than five words has one shingle, its whole sequence; one without words has none and key 0.
    """
    words, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    n = np.minimum(counts, SHINGLE_WORDS)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the text's end
    starts = np.flatnonzero(left >= np.repeat(n, counts))
    total = np.zeros(len(starts), np.uint64)
    padded = np.r_[words, np.zeros(SHINGLE_WORDS, np.uint64)]
    size = n[owner[starts]]
    for i in range(SHINGLE_WORDS):
        factor = np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64))
        total += np.where(size > i, mix(padded[starts + i] + np.uint64(i + 1)) * factor, np.uint64(0))
    hashes, owner = mix(total), owner[starts]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, sizes = hashes[fresh], np.bincount(owner[fresh], minlength=len(counts))
    ends = np.cumsum(sizes)
    keys = np.array([int.from_bytes(hashlib.blake2b(hashes[e - s:e].tobytes(), digest_size=8).digest(), "little",
                                    signed=True) if s else 0 for s, e in zip(sizes, ends, strict=True)], np.int64)
    return hashes, sizes, keys


def _by_chunk(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        at = 0
        for texts in text_chunks(batch.column(1)):
            yield batch.column(0).slice(at, len(texts)), texts
            at += len(texts)


def set_sizes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id, the number of shingles and the set key of each document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _by_chunk(batches):
            _, sizes, keys = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(keys)], ["id", "n", "key"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(measure, f"id {id_type}, n long, key long")


def shared_shingles(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each set key, how many of its shingles another set has too.

    The shingle hashes are dealt into groups by value; a group sees all its
    shingles, four bytes each, and an equal part of every document.
    """
    n_groups = partitions(docs.sparkSession) * GROUPS_PER_PARTITION

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _by_chunk(batches):
            hashes, sizes, keys = shingle_sets(texts)
            group = (hashes % np.uint64(n_groups)).astype(np.int32)
            owner = np.repeat(np.arange(len(keys)), sizes)
            order = np.argsort(group, kind="stable")
            group, owner, short = group[order], owner[order], (hashes[order] >> np.uint64(32)).astype(np.uint32)
            cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else []
            rows = []
            for start, end in zip(cuts, [*cuts[1:], len(group)], strict=True):
                own, n = np.unique(owner[start:end], return_counts=True)
                rows.append((int(group[start]), keys[own].tobytes(), n.astype(np.uint32).tobytes(),
                             short[start:end].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["part", "keys", "sizes", "hashes"])

    def count(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        keys, sizes, hashes = joined("keys", np.int64), joined("sizes", np.uint32), joined("hashes", np.uint32)
        _, first = np.unique(keys, return_index=True)  # equal sets count as one
        one = np.zeros(len(keys), bool)
        one[first] = True
        hashes, keys, sizes = hashes[np.repeat(one, sizes)], keys[one], sizes[one]
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        shared = np.empty(len(hashes), bool)
        shared[order] = np.r_[same, False] | np.r_[False, same]
        n = np.add.reduceat(shared, (np.cumsum(sizes) - sizes).astype(np.int64), dtype=np.int64)
        return pa.table({"key": keys[n > 0], "n_shared": n[n > 0]})

    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return (docs.select(id_col, text_col).mapInArrow(deal, "part int, keys binary, sizes binary, hashes binary")
            .groupBy("part").applyInArrow(count, "key long, n_shared long")
            .groupBy("key").agg(F.sum("n_shared").alias("n_shared")))


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``label``) of each connected group, for every ``node`` in the links ``a``, ``b``.

    Labels spread along the links and then jump to their label's label, so the
    rounds grow with the logarithm of a group's extent.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        spread = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("new"))
        ahead = labels.select(F.col("node").alias("new"), F.col("label").alias("jump"))
        labels = keep(spread.join(ahead, "new").select("node", "old", F.least("new", "jump").alias("label")), "labels")
        changed = labels.where("old != label").limit(1).count()
        labels = labels.select("node", "label")
        if not changed:
            return labels


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least 0.75, directly or by a chain.

    Returns one row per input row: the id column, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links, itself included.
    Null and empty texts have no shingles and are alone. Repeated rows and equal
    texts are linked. A row with a null id is grouped by its text like others,
    but never names a group; alone, its component is null. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    sizes = keep(set_sizes(docs, id_col, text_col), "set-sizes")
    sets = sizes.where("n > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    possible = keep(sets.join(shared_shingles(docs, id_col, text_col), "key")
                    .where("4 * n_shared >= 3 * n"), "possible-sets")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _by_chunk(batches):
            hashes, n, keys = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.ListArray.from_arrays(np.r_[0, np.cumsum(n)].astype(np.int32),
                                                          hashes.view(np.int64))], ["key", "shingles"])

    ids = possible.select(F.col("id").alias("_id")).distinct()  # null stands for all rows without an id
    texts = docs.select(id_col, text_col).join(ids, F.col(id_col).eqNullSafe(F.col("_id")), "left_semi")
    found = texts.mapInArrow(shingles, "key long, shingles array<long>").dropDuplicates(["key"])
    nodes = keep(possible.join(found, "key"), "sets")

    # what a partner's size may be at most: the overlap is at most n_shared, and at least 3/7 of both sizes
    indexed = F.slice("shingles", 1, INDEXED)
    entries = nodes.select(F.explode(indexed).alias("shingle"), "key", "n", "n_shared", indexed.alias("indexed"),
                           F.expr("7 * n_shared div 3 - n").alias("largest"))
    fits = "{a}.n <= {b}.largest AND {b}.n <= {a}.largest AND 4 * {a}.n >= 3 * {b}.n AND 4 * {b}.n >= 3 * {a}.n"

    def measured(pairs: DataFrame) -> DataFrame:
        """The pairs with the number of shingles they share, and whether that links them."""
        own = nodes.select("key", "n", "shingles")
        left, right = (own.select(*(F.col(c).alias(f"{c}_{side}") for c in own.columns)) for side in "ab")
        return (pairs.join(right, pairs["b"] == right["key_b"]).join(left, pairs["a"] == left["key_a"])
                .withColumn("common", F.size(F.array_intersect("shingles_a", "shingles_b")))
                .select("a", "b", "common", F.expr("100 * common >= 75 * (n_a + n_b - common)").alias("linked")))

    lead = keep(entries.groupBy("shingle").agg(
        F.min(F.struct(F.expr("(n - n_shared) / n"), "key", "n", "largest")).alias("lead"), F.count("*").alias("length"))
        .where("length > 1"), "leads")
    stars = keep(measured(
        entries.alias("x").join(lead, "shingle").where("x.key != lead.key AND " + fits.format(a="x", b="lead"))
        .select(F.col("lead.key").alias("a"), F.col("x.key").alias("b")).distinct()), "star-pairs")
    links = stars.where("linked").select("a", "b")
    groups = components(links)

    # lists that still hold several groups, without the entries that are too long for all others
    grouped = (entries.join(groups, entries["key"] == groups["node"], "left")
               .select(*entries.columns, F.coalesce("label", "key").alias("label")))
    mixed = grouped.groupBy("shingle").agg(F.min("n").alias("shortest"), F.min("label").alias("low"),
                                           F.max("label").alias("high")).where("low != high")
    known = stars.select(F.col("a").alias("lead_key"), F.col("b").alias("key"), "common")
    left_over = keep(grouped.join(mixed, "shingle").where("largest >= shortest")
                     .join(lead.select("shingle", F.col("lead.key").alias("lead_key")), "shingle")
                     .join(known, ["lead_key", "key"], "left")
                     .withColumn("inside", F.when(F.col("key") == F.col("lead_key"), F.col("n")).otherwise(F.col("common")))
                     .withColumn("outside", F.greatest(F.lit(0), F.col("n_shared") - F.col("inside")))
                     .select("shingle", "key", "n", "largest", "label", "indexed", "inside", "outside"), "left-over")
    # what two sets share lies inside the leading set, where each one's overlap is known, or outside it
    enough = """coalesce(7 * (least(x.inside, y.inside) + least(x.outside, y.outside)) >= 3 * (x.n + y.n)
        OR x.inside IS NULL OR y.inside IS NULL, true)"""
    pairs = (left_over.alias("x").join(left_over.alias("y"), "shingle")
             .where(f"x.key < y.key AND x.label != y.label AND {fits.format(a='x', b='y')} AND {enough} "
                    "AND element_at(array_intersect(x.indexed, y.indexed), 1) = shingle")  # only in their first list
             .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())
    more = keep(measured(pairs), "pairs").where("linked").select("a", "b")
    groups = components(links.union(more))

    named = sets.join(groups, sets["key"] == groups["node"], "left").select(
        "key", "id", F.coalesce("label", "key").alias("label"))
    names = named.groupBy("label").agg(F.min("id").alias("component_id"))
    by_key = named.join(names, "label").select("key", "component_id")
    alone = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).cast(id_type)
    # texts without words share no key, so that they don't gather in one task
    keyed = sizes.withColumn("key", F.when(F.col("n") > 0, F.col("key")))
    return keyed.join(by_key, "key", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                                                    alone.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, with all its columns.

    Rows that share an id stay or go together; rows with a null id stay.
    """
    groups = similar_groups(docs, id_col, text_col)
    name = free_name(docs, "gone")
    gone = groups.where(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias(name)).distinct()
    return docs.join(gone, F.col(id_col) == F.col(name), "left_anti")
