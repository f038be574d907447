"""Language identification by words, backing off to character n-grams.

A word that the model knows is scored by its log frequency in each language.
An unseen word is scored by its longest known character n-grams: five letters
first, then four, down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import text_chunks

UNKNOWN = "und"
LONGEST_GRAM = 5
WORD = re.compile(r"[^\W\d_]+")
LETTER = regex.compile(r"\p{L}")
#: Scored words that a task remembers before it starts over; it bounds memory, never results.
REMEMBERED = 400_000


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities per language; ``grams`` maps words (as ' word ') and n-grams to rows of ``scores``."""

    languages: list[str]
    grams: dict[str, int]
    scores: np.ndarray


def _grams(word: str, n: int) -> list[str]:
    marked = f"^{word}$"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        texts_per_language: int = 4000) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled texts.

    About ``texts_per_language`` texts of each language are used, chosen by a
    hash of their id; the model keeps every word and n-gram in them. Rows without a text or label are
    ignored; without any labelled row the model has no language.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0), np.float32))
    share = F.coalesce(*[F.when(F.col(lang_col) == lang, F.lit(min(1.0, texts_per_language / n)))
                         for lang, n in sizes.items()])
    sample = rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30)).select(lang_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found.setdefault(lang, Counter()).update(WORD.findall(text.as_py().lower()))
        for lang, words in found.items():
            grams = Counter()
            for word, n in words.items():
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, size):
                        grams[gram] += n
            for kind, counted in ((0, {f" {w} ": n for w, n in words.items()}), (1, grams)):
                if counted:
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang] * len(counted), "kind": [kind and len(g) for g in counted],
                        "gram": list(counted), "n": list(counted.values())})

    counted = (sample.mapInArrow(count, "lang string, kind long, gram string, n long")
               .groupBy("lang", "kind", "gram").agg(F.sum("n").alias("n")))
    known = counted.withColumn("total", F.sum("n").over(Window.partitionBy("lang", "kind"))).select(
        "lang", "gram", "n", "total").toArrow()
    grams = {g: i for i, g in enumerate(sorted(set(known["gram"].to_pylist())))}
    place = {lang: i for i, lang in enumerate(languages)}
    share_of = np.full((len(grams), len(languages)), 1e-7)
    for lang, gram, n, total in zip(*(known[c].to_pylist() for c in ("lang", "gram", "n", "total")), strict=True):
        share_of[grams[gram], place[lang]] += n / total
    scores = np.log(share_of / share_of.sum(axis=1, keepdims=True))
    return LanguageModel(languages, grams, scores.astype(np.float32))


class _WordScores(dict):
    """Row numbers of scored words; an unseen word is scored when first asked for."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.rows = np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[row] = self._score(word)
        self[word] = row
        return row

    def _score(self, word: str) -> np.ndarray | float:
        grams, scores = self.model.grams, self.model.scores
        known = grams.get(f" {word} ")
        if known is not None:
            return scores[known]
        for n in range(LONGEST_GRAM, 0, -1):
            found = [grams[g] for g in _grams(word, n) if g in grams]
            if found:
                return scores[found].mean(axis=0)
        return 0.0


def predict(text: Column | str, model: LanguageModel) -> Column:
    """The language of each text as a struct of ``lang`` and ``score`` (its posterior probability, 0 to 1).

    A null text or one without a letter is ``und`` with score 0, as is every
    text if the model has no language. Equally likely languages go to the first
    by name. Whole texts are read, however long.
    """
    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _WordScores(model)
        for texts in batches:
            langs, posteriors = [], []
            for part in text_chunks(texts):
                if len(known) > REMEMBERED:
                    known = _WordScores(model)
                for text in part.to_pylist():
                    if not text or not model.languages or not LETTER.search(text):
                        langs.append(UNKNOWN)
                        posteriors.append(0.0)
                        continue
                    words = [known[w] for w in WORD.findall(text.lower())]
                    total = known.rows[words].sum(axis=0, dtype=np.float64)
                    best = int(total.argmax())
                    langs.append(model.languages[best])
                    posteriors.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(posteriors, pa.float64())],
                                             ["lang", "score"])

    return identify(text)
