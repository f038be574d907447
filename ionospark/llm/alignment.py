"""Aligning the tokens of two tokenizers over the same texts, and how firmly their ids belong together.

Both tokenizers encode whole texts. Where a token with a leading space begins
in both at the same byte, the text is cut: such verified anchors split it into
windows of a few tokens each, which recur all over a corpus. How the tokens of
a window line up depends on its ids alone, so it is worked out once for each
tuple of ids and looked up from then on.

What the corpus says about a pair of ids takes a second step. Documents travel
in blocks. A block lists its distinct pairs; their counts are summed over all
blocks, and come back to the block's documents.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hashing import mix
from .packing import squeeze_ints, take_runs, unsqueeze_ints
from .tables import keep
from .words import text_chunks

#: Texts aligned at a time, and texts whose pairs of ids are listed together.
CHUNK_BYTES = 1_000_000
BLOCK_BYTES = 16_000_000
#: Windows remembered by a task before it starts anew.
REMEMBERED = 150_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE vocabulary (the JSON text of a tokenizers file with the usual split into words)."""

    def __init__(self, spec: str):
        import tiktoken

        parsed = json.loads(spec)
        before = parsed["pre_tokenizer"]
        if (parsed["model"]["type"], before["type"], before["use_regex"]) != ("BPE", "ByteLevel", True) or (
                before["add_prefix_space"] or parsed["normalizer"]):
            raise ValueError("only byte-level BPE tokenizers with the usual split and no normalizer are supported")
        letters = byte_letters()
        special = {t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in name): i for name, i in parsed["model"]["vocab"].items() if i not in special}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        # merges by rank give what the merge list gives, as ids follow the order of merges
        self._encode = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(" " + text) for text in texts]


class PieceTokenizer:
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = []
        for i in range(self._processor.get_piece_size()):
            name = self._processor.id_to_piece(i)
            byte = re.fullmatch(r"<0x([0-9A-F]{2})>", name) if self._processor.is_byte(i) else None
            self.pieces.append(bytes([int(byte[1], 16)]) if byte else name.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


class Aligner:
    """Aligns texts and remembers the windows it has seen."""

    def __init__(self, spec: str, model: bytes):
        self.tokenizers = ByteTokenizer(spec), PieceTokenizer(model)
        self.lengths = [np.array([len(p) for p in t.pieces], np.int64) for t in self.tokenizers]
        self.sizes = [n.tolist() for n in self.lengths]
        self.digits = list(map(str, range(max(map(len, self.sizes)))))
        self.spaced = [np.array([p.startswith(b" ") for p in t.pieces]) for t in self.tokenizers]
        self.known: dict[tuple[tuple[int, ...], tuple[int, ...]], int] = {}
        self.groups: list[str] = []
        self.n_groups: list[int] = []
        self.links: list[tuple[int, ...]] = []

    def window(self, a: tuple[int, ...], b: tuple[int, ...]) -> int:
        """The number under which the alignment of two id tuples is remembered."""
        found = self.known.get((a, b))
        if found is not None:
            return found
        digits = self.digits
        if len(a) == 1 or len(b) == 1:  # no end to share within
            names = [f"{','.join([digits[x] for x in a])}|{','.join([digits[y] for y in b])}"]
            links = [(x << 32) + y for x in a for y in b]
        else:
            names, links = self._groups(a, b)
        found = self.known[a, b] = len(self.groups)
        self.groups.append(";".join(names))
        self.n_groups.append(len(names))
        self.links.append(tuple(links))
        return found

    def _groups(self, a: tuple[int, ...], b: tuple[int, ...]) -> tuple[list[str], list[int]]:
        """The groups of a window as text, and its linked pairs of ids."""
        digits, (size_a, size_b) = self.digits, self.sizes
        names, links = [], []
        i = j = first_a = first_b = end_a = end_b = 0
        while i < len(a) or j < len(b):
            if end_a <= end_b:
                end_a += size_a[a[i]]
                i += 1
            else:
                end_b += size_b[b[j]]
                j += 1
            if end_a == end_b:
                own, other = a[first_a:i], b[first_b:j]
                names.append(f"{','.join([digits[x] for x in own])}|{','.join([digits[y] for y in other])}")
                links += [(x << 32) + y for x in own for y in other]
                first_a, first_b = i, j
        return names, links

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text: tokens of both, groups, their text, and the distinct pairs of ids with their numbers of links."""
        if len(self.known) > REMEMBERED:
            self.known, self.groups, self.n_groups, self.links = {}, [], [], []
        bodies = [b" " + text.encode() for text in texts]
        ids = [t.encode(texts) for t in self.tokenizers]
        whole = [bool(text) and all(b"".join(map(t.pieces.__getitem__, i[at])) == body
                                    for t, i in zip(self.tokenizers, ids, strict=True))
                 for at, (text, body) in enumerate(zip(texts, bodies, strict=True))]
        ids = [[i[at] if ok else [] for at, ok in enumerate(whole)] for i in ids]
        sizes = [np.fromiter(map(len, i), np.int64, len(i)) for i in ids]
        flat = [np.fromiter(chain.from_iterable(i), np.int32, n.sum()) for i, n in zip(ids, sizes, strict=True)]
        n_texts = len(texts)
        if not len(flat[0]):
            nothing = np.empty(0, np.int64)
            yield from ((0, 0, 0, "", nothing, nothing) for _ in texts)
            return
        # texts stand one after another: every one begins with a space in both, so windows never span two
        starts, begins = [], []
        for of, spaced, tokens in zip(self.lengths, self.spaced, flat, strict=True):
            ends = np.cumsum(of[tokens])
            starts.append(np.r_[0, ends[:-1]])
            begins.append(np.flatnonzero(spaced[tokens]))
        marked = np.zeros(int(ends[-1]), bool)
        marked[starts[0][begins[0]]] = True
        second = begins[1][marked[starts[1][begins[1]]]]
        marked[:] = False
        marked[starts[1][second]] = True
        first = begins[0][marked[starts[0][begins[0]]]]
        sides = list(zip(flat, (first, second), strict=True))

        total = np.zeros(len(first), np.uint64)
        counts = []
        for side, (tokens, at) in enumerate(sides):
            n = np.diff(np.r_[at, len(tokens)])
            place = np.arange(len(tokens)) - np.repeat(at, n)
            total += np.add.reduceat(mix((tokens.astype(np.uint64) << np.uint64(32))
                                         + (place * 2 + side + 1).astype(np.uint64)), at)
            counts.append(n)
        _, one, number = np.unique(total, return_index=True, return_inverse=True)
        tuples = []
        for (tokens, at), n in zip(sides, counts, strict=True):
            ids, ends = take_runs(tokens, at[one], n[one]).tolist(), np.cumsum(n[one]).tolist()
            tuples.append([tuple(ids[low:high]) for low, high in zip([0, *ends], ends)])
        kinds = list(map(self.window, *tuples))
        links = [self.links[k] for k in kinds]
        n_links = np.fromiter(map(len, links), np.int64, len(links))
        codes, place = np.unique(np.fromiter(chain.from_iterable(links), np.int64, n_links.sum()), return_inverse=True)
        each = n_links[number]
        linked = take_runs(place, (np.cumsum(n_links) - n_links)[number], each)

        text_of = np.searchsorted(np.cumsum(sizes[0]), first, side="right")
        pairs, times = np.unique(np.repeat(text_of, each) * len(codes) + linked, return_counts=True)
        cuts = np.searchsorted(pairs, np.arange(n_texts + 1) * len(codes))
        pairs = codes[pairs % len(codes)]
        names = [self.groups[k] for k in kinds]
        groups = np.array([self.n_groups[k] for k in kinds])[number]
        ends = np.searchsorted(text_of, np.arange(n_texts + 1))
        number = number.tolist()
        for i in range(n_texts):
            low, high = ends[i], ends[i + 1]
            yield (int(sizes[0][i]), int(sizes[1][i]), int(groups[low:high].sum()),
                   ";".join(map(names.__getitem__, number[low:high])), pairs[cuts[i]:cuts[i + 1]].copy(),
                   times[cuts[i]:cuts[i + 1]].astype(np.int32))


def align_documents(docs: DataFrame, spec: str, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                    with_groups: bool = True) -> DataFrame:
    """Align two tokenizations of each document and weigh its links by the corpus.

    ``spec`` is the JSON text of a byte-level BPE tokenizer, ``model`` the bytes
    of a sentencepiece model. Both encode the text with a space before it;
    special tokens' strings are plain text. Where both have a token end, a group
    ends: ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``. Every token of a group
    links to all of the other side.

    Returns one row per input row: the id column, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links to one of the ids most often
    linked with the first tokenizer's id, counted in documents), ``count_sum``
    (those document counts summed over the links), ``groups_sha256`` and, if
    ``with_groups``, ``groups``.

    Null and empty texts, and texts that either tokenizer changes, have no
    tokens: zeros and empty strings. Repeated rows count as documents of their
    own. Other columns are ignored. A text is aligned in one piece.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["block", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times", "codes", "n_docs"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        aligner = Aligner(spec, model)
        rows, size = [], 0

        def block() -> Iterator[pa.RecordBatch]:
            """The rows of one block, then its distinct pairs with the number of documents that have them."""
            name = os.urandom(12).hex()
            codes, place, n_docs = np.unique(np.concatenate([r[-2] for r in rows]), return_inverse=True, return_counts=True)
            ends = np.cumsum([len(r[-2]) for r in rows])
            for at in range(0, len(rows), 1000):
                part = rows[at:at + 1000]
                columns = [pa.array([name] * len(part)), pa.concat_arrays([r[0] for r in part])]
                columns += [pa.array([r[i] for r in part], pa.int64()) for i in range(1, 5)]
                columns.append(pa.array([r[5] for r in part], pa.large_string()).cast(pa.string()))
                columns.append(pa.array([squeeze_ints(place[e - len(r[-2]):e])
                                         for r, e in zip(part, ends[at:at + 1000], strict=True)], pa.binary()))
                columns.append(pa.array([squeeze_ints(r[-1]) for r in part], pa.binary()))
                columns += [pa.nulls(len(part), pa.list_(t)) for t in (pa.int64(), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names)
            listed = [pa.array([c], pa.list_(t)) for c, t in ((codes, pa.int64()), (n_docs.astype(np.int32), pa.int32()))]
            empty = [pa.nulls(1, c.type) for c in columns[1:-2]]
            yield pa.RecordBatch.from_arrays([pa.array([name]), *empty, *listed], names)

        for batch in batches:
            at = 0
            for texts in text_chunks(batch.column(1), CHUNK_BYTES):
                found = aligner.align([t or "" for t in texts.to_pylist()])
                for i, (n_a, n_b, n_groups, groups, pairs, times) in enumerate(found):
                    text = groups if with_groups else sha256(groups.encode()).hexdigest() if n_a else ""
                    rows.append((batch.column(0).slice(at + i, 1), n_a, n_b, n_groups, int(times.sum()), text, pairs, times))
                at += len(texts)
                size += texts.nbytes
                if size >= BLOCK_BYTES:
                    yield from block()
                    rows, size = [], 0
        if rows:
            yield from block()

    coded = keep(docs.select(id_col, text_col).mapInArrow(
        encode, f"block string, id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                "pairs binary, times binary, codes array<long>, n_docs array<int>"), "aligned")

    listed = coded.where("codes IS NOT NULL").select(
        "block", F.posexplode(F.arrays_zip("codes", "n_docs")).alias("place", "pair")).select(
        "block", "place", F.col("pair.codes").alias("code"), F.col("pair.n_docs").alias("n"))
    # an id of the first tokenizer has at most as many partners as the second has ids
    partners = Window.partitionBy(F.shiftright("code", 32))
    totals = listed.groupBy("code").agg(F.sum("n").alias("n_docs")).withColumn(
        "best", F.col("n_docs") == F.max("n_docs").over(partners))
    weighed = listed.select("block", "place", "code").join(totals, "code").select(
        "block", "place", "n_docs", "best").toDF("block", "place", "n_docs", "best")

    def weigh(documents: pa.Table, weights: pa.Table) -> pa.Table:
        order = np.argsort(weights["place"].to_numpy())
        counts, best = weights["n_docs"].to_numpy()[order], weights["best"].to_numpy()[order]
        sums = []
        for pairs, times in zip(documents["pairs"], documents["times"], strict=True):
            place, n = unsqueeze_ints(pairs.as_py()), unsqueeze_ints(times.as_py())
            sums.append((int(n[best[place]].sum()), int((n * counts[place]).sum())) if len(n) else (0, 0))
        n_best, count_sum = zip(*sums, strict=True) if sums else ((), ())
        return (documents.select(["id", "n_a", "n_b", "n_groups", "n_links"])
                .append_column("n_best", pa.array(n_best, pa.int64()))
                .append_column("count_sum", pa.array(count_sum, pa.int64())).append_column("groups", documents["groups"]))

    documents = coded.where("codes IS NULL").drop("codes", "n_docs").groupBy("block")
    found = documents.cogroup(weighed.groupBy("block")).applyInArrow(
        weigh, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("") if with_groups else F.col("groups")
    return found.withColumn("groups_sha256", digest).select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
        *(["groups"] if with_groups else []))
