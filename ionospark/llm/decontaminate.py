"""Finding passages of benchmark items in training documents, in DataFrame operations only.

Texts are normalised to lower-case words. Every window of 13 item words is
hashed; the documents' windows are tested against that hash set inside the
scan, and the few that hit are verified word by word against the items.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import free_name

WINDOW = 13
#: Runs of digits, letters and non-ASCII characters, after A-Z became a-z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Up to so many benchmark windows travel with the scan as a hash set; more are joined.
LARGEST_SET = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> Column:
    """The normalised words of a text; null has none."""
    col = F.col(text)
    lowered = F.when(F.octet_length(col) == F.char_length(col), F.lower(col)).otherwise(
        F.translate(col, UPPER, LOWER))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each distinct window of the items with the items it occurs in.

    An item of fewer words than a window is one window; an item without words has none.
    """
    return (benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(text_col).alias("words"))
            .where(F.size("words") > 0)
            .withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
            .select("item", "length", "words", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
                    .alias("at"))
            .select("item", "length", F.expr("slice(words, at, length)").alias("window"))
            .groupBy("length", "window").agg(F.collect_set("item").alias("items"))
            .withColumn("hash", F.xxhash64("window")))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The benchmark passages of each document.

    Returns one row per input row: the id, ``text_hash`` (of the text, to tell
    rows of one id apart), ``n_words``, ``n_hit`` (words inside an occurrence of
    a benchmark window), ``items`` (ids of the items with such windows, sorted
    as strings; a null item id is left out) and ``spans`` (structs of the first
    hit word, from 1, and the number of words). Null and empty texts have no
    words; an empty benchmark hits nothing; other columns are ignored.
    """
    windows = benchmark_windows(benchmark, item_col, item_text_col)
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    few = windows.limit(LARGEST_SET + 1).count() <= LARGEST_SET
    by_length: dict[int, list[int]] = {n: [] for n in lengths}
    if few:
        for r in windows.select("length", "hash").distinct().collect():
            by_length[r.length].append(r.hash)

    def hits(n: int) -> Column:
        """The document's windows of n words that may be the benchmark's."""
        test = f"xxhash64(slice(words, i, {n})) IN ({', '.join(map(str, by_length[n]))})" if few else "true"
        return F.expr(f"""transform(
            filter(CASE WHEN size(words) >= {n} THEN sequence(1, size(words) - {n} + 1)
                        ELSE cast(array() AS array<int>) END, i -> {test}),
            i -> struct(i AS at, {n} AS length, slice(words, i, {n}) AS window))""")

    none = F.expr("cast(array() AS array<struct<at: int, length: int, window: array<string>>>)")
    scanned = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                           words_of(text_col).alias("words"))
               .select("id", "text_hash", F.size("words").cast("long").alias("n_words"),
                       reduce(F.concat, map(hits, lengths), none).alias("hits"))
               .withColumn("row", F.monotonically_increasing_id())
               .select("id", "text_hash", "n_words", "row", F.explode_outer("hits").alias("hit"))
               .select("id", "text_hash", "n_words", "row", "hit.at", "hit.length", "hit.window"))
    found = scanned.join(windows.select("window", "items"), "window", "left")
    hit = F.when(F.col("items").isNotNull(), F.struct("at", "length"))
    # hits in order of their position; each extends the last span or starts a new one
    merge = """aggregate(array_sort(hits), cast(array() AS array<struct<at: int, length: int>>), (spans, h) -> CASE
        WHEN size(spans) > 0 AND h.at <= spans[size(spans) - 1].at + spans[size(spans) - 1].length
        THEN concat(slice(spans, 1, size(spans) - 1), array(struct(spans[size(spans) - 1].at AS at,
            greatest(spans[size(spans) - 1].length, h.at + h.length - spans[size(spans) - 1].at) AS length)))
        ELSE concat(spans, array(h)) END)"""
    return (found.groupBy("row", "id", "text_hash", "n_words")
            .agg(F.collect_set(hit).alias("hits"), F.collect_set("items").alias("items"))
            .select(F.col("id").alias(id_col), "text_hash", "n_words", F.expr(merge).alias("spans"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
            .withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, s) -> n + s.length)")))


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least one word in twenty lies inside a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Remove contaminated documents, or only their benchmark passages (``remove="spans"``).

    Rows that are not contaminated stay as they are, with all their columns,
    null ids and repetitions included. With ``"spans"`` the hit words go, each
    with what follows it up to the next word.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    own_id, own_hash, spans, pieces, first = (
        free_name(docs, n) for n in ("hit_id", "hit_text", "hit_spans", "word_pieces", "first_word"))
    bad = (find_passages(docs, benchmark, id_col, text_col)
           .where(is_contaminated(F.col("n_words"), F.col("n_hit")))
           .select(F.col(id_col).alias(own_id), F.col("text_hash").alias(own_hash), F.col("spans").alias(spans))
           .dropDuplicates([own_id, own_hash]))
    same = F.col(id_col).eqNullSafe(F.col(own_id)) & (F.xxhash64(text_col) == F.col(own_hash))
    if remove == "documents":
        return docs.join(bad, same, "left_anti")
    letters = WORD[:-1].replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")  # upper case stays here
    other = letters.replace("[^", "[")
    split = F.regexp_extract_all(text_col, F.lit(f"^{other}+|{letters}+{other}*"), F.lit(0))
    before = F.when(F.regexp_like(text_col, F.lit(f"^{other}")), 0).otherwise(1)
    kept = F.expr(f"""array_join(filter({pieces}, (p, i) ->
        NOT exists({spans}, s -> i + {first} >= s.at AND i + {first} < s.at + s.length)), '')""")
    cleaned = F.when(F.col(spans).isNull(), F.col(text_col)).otherwise(kept)
    return (docs.join(bad, same, "left").withColumn(pieces, F.when(F.col(spans).isNotNull(), split))
            .withColumn(first, before).withColumn(text_col, cleaned).select(*docs.columns))
