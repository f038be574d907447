"""BPE encoding and decoding through a table of distinct words.

Texts are split into pre-tokens in blocks of documents. A block holds each of
its distinct words once, and its documents as positions in that word list. The
words of all blocks are shuffled by word, so that each distinct word of the
corpus is encoded exactly once; its ids return to the blocks, where they are
joined back by position. Decoding joins ids to their pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .packing import by_value, squeeze, squeeze_ints, take_runs, unsqueeze, unsqueeze_ints
from .tables import keep, partitions
from .words import splitter, text_chunks

BLOCK_BYTES = 20_000_000
#: Words joined back to their ids at a time.
JOINED_WORDS = 100_000
#: Word lists per shuffle partition, so that partitions come out even.
PARTS_PER_PARTITION = 8
DOCS = -1  # the part number of a block's documents


def word_blocks(docs: DataFrame, id_col: str, text_col: str, spec: str, n_parts: int) -> DataFrame:
    """Blocks of documents: a row with the documents as word positions, and rows with the words by part.

    A block numbers its words from the most frequent on, and ``parts`` holds the part of each.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = splitter(spec)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in text_chunks(batch.column(1), BLOCK_BYTES):
                lengths, pieces = [], []
                for text in texts:
                    own = words.split(text.as_py())
                    lengths.append(len(own))
                    pieces.append(pa.array(own, pa.string()))
                coded = pa.concat_arrays(pieces).dictionary_encode()
                found, indices = coded.dictionary, coded.indices.to_numpy()
                order = np.argsort(-np.bincount(indices, minlength=len(found)), kind="stable")
                rank = np.empty(len(order), np.int32)
                rank[order] = np.arange(len(order), dtype=np.int32)
                listed = np.array(found.take(pa.array(order)).to_pylist(), object)
                part = np.array([zlib.crc32(w.encode()) % n_parts for w in listed], np.int32)
                rows = [(DOCS, batch.column(0).slice(at, len(texts)), np.array(lengths, np.int32).tobytes(),
                         squeeze_ints(rank[indices]), squeeze_ints(part), None)]
                rows += [(p, None, None, None, None, squeeze("\n".join(listed[own]).encode()))
                         for p, own in by_value(part)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(rows), pa.int64())]
                    + [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                block, at = block + 1, at + len(texts)

    id_type = docs.schema[id_col].dataType.simpleString()
    types = [pa.int32(), pa.list_(docs.select(id_col).limit(0).toArrow().schema[0].type), *[pa.binary()] * 4]
    names = ["block", "part", "ids", "lengths", "positions", "parts", "words"]
    return docs.select(id_col, text_col).mapInArrow(
        split, f"block long, part int, ids array<{id_type}>, lengths binary, positions binary, parts binary, words binary")


def encode_words(blocks: DataFrame, spec: str, n_partitions: int) -> DataFrame:
    """The ids of each block's words, part by part: all ids in order, and how many each word has."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = splitter(spec)
        known: dict[str, list[int]] = {}  # a word is in one partition only, so it is encoded once
        for batch in batches:
            out = {"block": [], "part": [], "word_ids": [], "counts": []}
            for block, part, data in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                listed = unsqueeze(data).decode().split("\n")
                new = [w for w in listed if w not in known]
                known.update(zip(new, words.encode(new), strict=True))
                ids = [known[w] for w in listed]
                for name, value in zip(out, (block, part, squeeze_ints(np.fromiter((i for own in ids for i in own), int)),
                                             squeeze_ints(np.fromiter(map(len, ids), int))), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema([("block", pa.int64()), ("part", pa.int32()),
                                                             ("word_ids", pa.binary()), ("counts", pa.binary())]))

    return (blocks.where(F.col("part") != DOCS).select("block", "part", "words").repartition(n_partitions, "part")
            .mapInArrow(encode, "block long, part int, word_ids binary, counts binary"))


def encode_documents(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    Returns one row per input row: the id column, ``ids`` (array<int>, as the
    tokenizers library encodes the text without added special tokens) and
    ``decoded`` (as the library decodes those ids, special tokens kept, for
    tokenizers without a decoder: the pieces joined by a space). Null and empty
    texts have no ids and decode to ''. Repeated rows stay repeated, ids may be
    null, and other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    n = partitions(spark)
    blocks = keep(word_blocks(docs, id_col, text_col, spec, n * PARTS_PER_PARTITION), "word-blocks")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def join_back(docs_side: pa.Table, words_side: pa.Table) -> pa.Table:
        pieces = pa.array(splitter(spec).pieces_by_id())
        row, side = docs_side.to_pylist()[0], words_side.sort_by("part")
        flat = lambda name: np.concatenate([np.empty(0, np.int32), *map(unsqueeze_ints, side[name].to_pylist())])
        word_ids, by_part = flat("word_ids"), flat("counts").astype(np.int64)
        order = np.argsort(unsqueeze_ints(row["parts"]), kind="stable")  # from the order by part to the block's own
        starts, counts = np.empty((2, len(order)), np.int64)
        starts[order], counts[order] = np.cumsum(by_part) - by_part, by_part
        positions = unsqueeze_ints(row["positions"])
        ends = np.cumsum(np.r_[0, np.frombuffer(row["lengths"], np.int32)])
        ids = docs_side["ids"].combine_chunks().flatten()
        out, first = [], 0
        while first < len(ids):  # some documents at a time, which keeps the arrays in the processor's cache
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + JOINED_WORDS, "right")) - 1)
            own = positions[ends[first]:ends[last]]
            tokens = take_runs(word_ids, starts[own], counts[own])
            before = np.cumsum(np.r_[0, counts[own]])
            offsets = before[ends[first:last + 1] - ends[first]].astype(np.int32)
            decoded = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces.take(pa.array(tokens))), " ")
            out.append(pa.Table.from_arrays(
                [ids.slice(first, last - first), pa.ListArray.from_arrays(offsets, pa.array(tokens, pa.int32())), decoded],
                [id_col, "ids", "decoded"]))
            first = last
        return pa.concat_tables(out)

    return (blocks.where(F.col("part") == DOCS).drop("part", "words").groupBy("block")
            .cogroup(encode_words(blocks, spec, n).groupBy("block")).applyInArrow(join_back, schema))
