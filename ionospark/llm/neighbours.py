"""Approximate nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors are lengthened by one component to a common norm, which makes the
nearest by distance those of largest inner product. Each table hashes a vector
to the cells of random projections. A query visits its own bucket and then
perturbed ones in the order in which they are likely to hold its neighbours;
the candidates of all tables are ranked by their exact inner product.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import keep

#: Larger buckets are searched in blocks of about so many vectors.
BLOCK_ROWS = 4096
MULTIPLIER = 0x9E3779B97F4A7C15


def _rows(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def bucket_keys(cells: np.ndarray, table: int) -> np.ndarray:
    """One number for each row of cells."""
    keys = np.full(cells.shape[:-1], table + 1, np.uint64)
    for i in range(cells.shape[-1]):
        keys = (keys ^ cells[..., i].astype(np.int64).view(np.uint64)) * np.uint64(MULTIPLIER)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", n_tables: int = 4, n_hashes: int = 4, width: float = 2.0,
            n_probes: int = 12, seed: int = 7) -> DataFrame:
    """The k vectors of largest inner product found for each query, never the query's own id.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score`` (the
    inner product in double precision), ties to the smaller id. Every row of
    ``vectors`` is indexed. Vectors that are null, zero, of another length than
    most, or hold null or non-finite components take no part, nor do null ids.
    Repeated rows count once. Queries for which the probed buckets hold fewer
    than k vectors are searched against all vectors.
    """
    length = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    n_dims = length["n"] if length else 1

    def clean(df: DataFrame) -> DataFrame:
        v = F.col("vector")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & (F.size(v) == n_dims) & finite & F.exists(v, lambda x: x != 0))
                .distinct())

    # of equal vectors only the k + 1 smallest ids can be among the k nearest others
    by_vector = Window.partitionBy("vector").orderBy("id")
    base = keep(clean(vectors).withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    asked = keep(clean(queries), "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    longest = base.agg(F.max(norm)).first()[0]
    rng = np.random.default_rng(seed)
    planes = rng.normal(size=(n_tables, n_dims + 1, n_hashes))
    shifts = rng.uniform(0, width, size=(n_tables, n_hashes))
    moves = np.array(list(itertools.product((-1, 0, 1), repeat=n_hashes)))

    def hash_base(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            x = _rows(column) / longest
            x = np.c_[x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))]
            keys = [bucket_keys(np.floor((x @ planes[t] + shifts[t]) / width), t) for t in range(n_tables)]
            yield pa.array(list(np.stack(keys, axis=1)), pa.list_(pa.int64()))

    def hash_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            x = _rows(column)
            x = np.c_[x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))]
            keys = []
            for t in range(n_tables):
                place = (x @ planes[t] + shifts[t]) / width
                cell = np.floor(place)
                inside = (place - cell)[:, None, :]
                # the squared distance to a neighbouring cell tells how likely a neighbour fell into it
                far = np.where(moves == 0, 0, np.where(moves < 0, inside, 1 - inside) ** 2).sum(axis=2)
                best = np.argsort(far, axis=1, kind="stable")[:, :n_probes]
                keys.append(bucket_keys(cell[:, None, :] + moves[best], t))
            yield pa.array(list(np.concatenate(keys, axis=1)), pa.list_(pa.int64()))

    def typed(function, kind):  # annotations that name types from inside a function can't be resolved by Spark
        function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(function, kind)

    id_type = vectors.schema[id_col].dataType.simpleString()

    def rank(q: pa.Table, x: pa.Table) -> pa.Table:
        out = {"query_id": [], "ids": [], "score": []}
        if len(q) and len(x):
            base_rows, query_rows = (_rows(t["vector"].combine_chunks()) for t in (x, q))
            for start in range(0, len(q), 512):
                part = query_rows[start:start + 512]
                near = part @ base_rows.T
                cut = np.partition(near, -min(k + 1, len(x)), axis=1)[:, -min(k + 1, len(x))]
                row, col = np.nonzero(near >= cut[:, None] - 1e-9)
                out["query_id"].append(q["id"].combine_chunks().take(pa.array(start + row)))
                out["ids"].append(x["ids"].combine_chunks().take(pa.array(col)))
                out["score"].append(pa.array(np.einsum("ij,ij->i", part[row], base_rows[col])))
        return pa.table({c: pa.chunked_array(v, t) for (c, v), t in zip(out.items(), types, strict=True)})

    types = [asked.limit(0).toArrow().schema.field("id").type, base.limit(0).toArrow().schema.field("ids").type,
             pa.float64()]

    def search(index: DataFrame, probes: DataFrame) -> DataFrame:
        """Rank the vectors of each visited bucket, block by block."""
        blocks = index.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_blocks"))
        dealt = index.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("vector"), "n_blocks").cast("int"))
        sent = probes.join(blocks, "key").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        found = (sent.select("key", "block", "id", "vector").groupBy("key", "block")
                 .cogroup(dealt.select("key", "block", "ids", "vector").groupBy("key", "block"))
                 .applyInArrow(rank, f"query_id {id_type}, ids array<{id_type}>, score double"))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return (found.select("query_id", F.explode("ids").alias("id"), "score").where("id != query_id")
                .groupBy("query_id", "id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    whole = base.withColumn("key", F.lit(0).cast("long"))
    index = keep(base.withColumn("key", F.explode(typed(hash_base, "array<long>")("vector"))), "buckets")
    probes = asked.withColumn("key", F.explode(F.array_distinct(typed(hash_queries, "array<long>")("vector"))))
    found = keep(search(index, probes), "found")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    missed = keep(asked.join(full, "id", "left_anti"), "missed")
    result = found
    if missed.limit(1).count():
        result = found.join(full, found["query_id"] == full["id"], "left_semi").unionByName(
            search(whole, missed.withColumn("key", F.lit(0).cast("long"))))
    return result.select("query_id", "rank", F.col("id").alias(id_col), "score")
