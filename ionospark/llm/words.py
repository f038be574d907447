"""Splitting text into the pre-tokens of a BPE tokenizer, and encoding them one by one.

The tokenizers this module reads lower-case their input, split it with a
pattern and then merge characters within each piece, so the ids of a text are
the ids of its pieces in order. A distinct piece needs encoding only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

from .hashing import Memo

CHUNK_BYTES = 2_000_000


def text_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut a column of texts into slices of about ``max_bytes``; a longer text is a slice of its own."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if size and size + n > max_bytes:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield texts.slice(start)


class PieceSplitter:
    """The pre-tokens of a text, and the ids of single pre-tokens."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(spec)
        steps = parsed["pre_tokenizer"]["pretokenizers"]
        if steps[0]["type"] != "Split" or not steps[0]["invert"] or steps[1]["type"] != "ByteLevel":
            raise ValueError("only tokenizers that split by a pattern into byte-level pieces are supported")
        pattern = steps[0]["pattern"]["Regex"]
        self.any_text = regex.compile(pattern)
        self.plain_text = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.at_special = re.compile("|".join(sorted(map(re.escape, self.special), key=len, reverse=True)) or r"(?!)")
        self.vocabulary = parsed["model"]["vocab"]
        self.word_end = parsed["model"].get("end_of_word_suffix") or ""

    def _ordinary(self, text: str) -> list[str]:
        if text.isascii():
            return self.plain_text.findall(text.lower())
        return self.any_text.findall(self.tokenizer.normalizer.normalize_str(text))

    def split(self, text: str | None) -> list[str]:
        """Pre-tokens in order; a special token's string is a piece of its own, as in the library."""
        if not text:
            return []
        if self.at_special.search(text) is None:
            return self._ordinary(text)
        pieces, end = [], 0
        for found in self.at_special.finditer(text):
            pieces += self._ordinary(text[end:found.start()])
            pieces.append(found[0])
            end = found.end()
        return pieces + self._ordinary(text[end:])

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece on its own."""
        return [e.ids for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]

    def pieces_by_id(self) -> list[str]:
        """The string of every id, '' where the vocabulary has a hole."""
        names = [""] * (max([*self.vocabulary.values(), *self.special.values()]) + 1)
        for name, i in [*self.vocabulary.items(), *self.special.items()]:
            names[i] = name
        return names


_SPLITTERS = Memo()


def splitter(spec: str) -> PieceSplitter:
    """The splitter of a tokenizer, made once."""
    if spec not in _SPLITTERS:
        _SPLITTERS.clear()
        _SPLITTERS[spec] = PieceSplitter(spec)
    return _SPLITTERS[spec]


def read_spec(path: str) -> str:
    """The tokenizer file's text. It travels with the tasks, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
