"""Counting the tokens of texts without encoding most of their words.

Most words of running text are a single token. Which vocabulary strings encode
alone as exactly one token is proven once, before the job starts; the tasks
count those pre-tokens directly and run merges only for the others, once per
distinct one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import splitter, text_chunks

#: Merged pieces that a task remembers before it starts over; it bounds memory, never results.
REMEMBERED = 500_000


def whole_tokens(spec: str) -> list[str]:
    """The pre-tokens that the tokenizer encodes as one token, found by encoding each vocabulary string."""
    words = splitter(spec)
    end = words.word_end
    shown = _bytes_by_symbol()
    candidates = []
    for name in words.vocabulary:
        if end and not name.endswith(end):
            continue
        try:
            text = bytes(shown[c] for c in name[: len(name) - len(end)]).decode()
        except (KeyError, UnicodeDecodeError):
            continue
        if words.split(text) == [text]:
            candidates.append(text)
    return [text for text, ids in zip(candidates, words.encode(candidates), strict=True) if len(ids) == 1]


def _bytes_by_symbol() -> dict[str, int]:
    """Byte-level vocabularies show printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_count(text: Column | str, spec: str) -> Column:
    """The number of tokens of each text, as the tokenizers library gives it without added special tokens.

    ``spec`` is the tokenizer file's text. Null and empty texts have 0 tokens;
    special tokens' strings inside a text count as one token each, the
    library's default. Whole texts are counted, however long.
    """
    whole = whole_tokens(spec)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = splitter(spec)
        known = dict.fromkeys(whole, 1)
        for texts in batches:
            counts = []
            for part in text_chunks(texts):
                pieces = [words.split(t) for t in part.to_pylist()]
                if len(known) > len(whole) + REMEMBERED:
                    known = dict.fromkeys(whole, 1)
                new = list({p for ps in pieces for p in ps if p not in known})
                known.update(zip(new, map(len, words.encode(new)), strict=True))
                counts += [sum(map(known.__getitem__, ps)) for ps in pieces]
            yield pa.array(counts, pa.int64())

    return count(text)
