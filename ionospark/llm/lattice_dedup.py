"""Near-duplicate vectors by cosine, found through the cells of an eight-dimensional lattice.

Each table projects the vectors to eight dimensions and decodes them to points
of the E8 lattice. Two vectors meet if one of them lies in a cell that the
other one visits: its own or one of the nearest neighbouring cells.

Copies of one item would meet pair by pair. They are gathered into balls
first: vectors within half the threshold's angle of one vector are all linked
to each other, so a ball needs no comparison inside and acts as one vector.
Only between balls whose distance leaves it open are their vectors compared.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .jaccard import components
from .neighbours import bucket_keys
from .tables import keep, partitions

#: Angles, in radians, are compared with this allowance for rounding.
SLACK = 1e-9
#: Cells and balls with more members are compared in blocks of about so many.
BLOCK_ROWS = 4096
GROUPS_PER_PARTITION = 4


def lattice_neighbours() -> np.ndarray:
    """The steps from a point of the E8 lattice to its 240 nearest ones."""
    steps = [np.eye(8)[i] * s + np.eye(8)[j] * t for i, j in itertools.combinations(range(8), 2)
             for s in (1, -1) for t in (1, -1)]
    halves = (np.array(s) for s in itertools.product((0.5, -0.5), repeat=8))
    return np.array(steps + [h for h in halves if (h < 0).sum() % 2 == 0])


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The E8 point next to each row: the better of the nearest even-sum integer points and half-integer ones."""
    def even_sum(y: np.ndarray) -> np.ndarray:
        whole = np.round(y)
        rest = y - whole
        rows, worst = np.arange(len(y)), np.abs(rest).argmax(axis=1)
        odd = whole.sum(axis=1) % 2 != 0
        whole[rows[odd], worst[odd]] += np.where(rest[rows, worst] >= 0, 1, -1)[odd]
        return whole

    integer, half = even_sum(x), even_sum(x - 0.5) + 0.5
    closer = ((x - integer) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], integer, half)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    x = matrix(column)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very small or large components stay in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def angle(a: str, b: str) -> Column:
    """The angle between two unit vectors, from their half difference and half sum, exact for small ones too."""
    length = lambda of: F.sqrt(F.aggregate(F.zip_with(a, b, of), F.lit(0.0), lambda s, x: s + x * x))
    return 2 * F.atan2(length(lambda x, y: x - y), length(lambda x, y: x + y))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str,
                   zeros: bool = False) -> tuple[DataFrame, Column]:
    """Rows as ``id`` and ``vector``, and whether a vector can be compared.

    Null vectors, those of another length than most, those with null or
    non-finite components and, unless ``zeros``, zero vectors can't.
    """
    element = vectors.schema[vector_col].dataType.elementType
    kind = element if isinstance(element, T.FloatType) else T.DoubleType()
    rows = vectors.select(F.col(id_col).alias("id"), F.transform(
        vector_col, lambda x: x.cast(kind) + F.lit(0).cast(kind)).alias("vector"))  # turns -0 into 0
    usual = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = (F.size(v) == (usual["n"] if usual else 1)) & finite
    if not zeros:
        good &= F.exists(v, lambda x: x != 0)
    return rows, F.coalesce(good, F.lit(False))


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.9, id_col: str = "vec_id",
                    vector_col: str = "embedding", n_tables: int = 4, n_probes: int = 8, cell_width: float = 1.6,
                    seed: int = 11) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine`` and group them by their links.

    Returns one row per input row: the id column, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links,
    itself included) and ``kept`` (whether that is the row's own). No pair
    below the threshold is linked; a pair exactly at it can be missed with a
    probability of a few hundredths, more similar ones hardly ever.

    Vectors that can't be compared (see ``usable_vectors``) link with nothing.
    Repeated rows count once and get the same answer. A row without an id is
    linked like others but never names a group; alone, its component is null
    and it is kept. Other columns are ignored.
    """
    spark = vectors.sparkSession
    limit = math.acos(least_cosine)
    rows, usable = usable_vectors(vectors, id_col, vector_col)
    # equal vectors are one node; written down, its number stays the same for all later steps
    nodes = keep(rows.where(usable).distinct().groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
                 .withColumn("node", F.monotonically_increasing_id()), "nodes")
    first = nodes.select(F.size("vector").alias("n")).first()
    n_dims = first["n"] if first else 1
    rng = np.random.default_rng(seed)
    planes = rng.normal(size=(n_tables, n_dims, 8)) / cell_width
    shifts = rng.uniform(size=(n_tables, 8))
    steps = lattice_neighbours()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                x = unit_rows(batch.column("vector"))
                own, visited = [], []
                for t in range(n_tables):
                    place = x @ planes[t] + shifts[t]
                    cell = nearest_lattice_points(place)
                    # a neighbouring point is the closer, the more its step points along the way to the vector
                    near = np.argpartition(-((place - cell) @ steps.T), n_probes, axis=1)[:, :n_probes]
                    own.append(bucket_keys(2 * cell, t))
                    visited.append(bucket_keys(2 * (cell[:, None, :] + steps[near]), t))
                lists = [pa.array(list(v), pa.list_(pa.int64()))
                         for v in (np.stack(own, axis=1), np.concatenate(visited, axis=1))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array(list(x), pa.list_(pa.float64())), *lists],
                    ["node", "unit", "own", "visited"])

    cells = keep(nodes.select("node", "vector").mapInArrow(
        decode, "node long, unit array<double>, own array<long>, visited array<long>"), "cells")

    # balls: each vector joins the first one of its cells that lies within half the threshold's angle
    inside = cells.select("node", F.explode("own").alias("cell"))
    leaders = (inside.join(inside.groupBy("cell").agg(F.min("node").alias("leader")), "cell")
               .where("leader != node").select("node", "leader").distinct())
    centre = cells.select(F.col("node").alias("leader"), F.col("unit").alias("centre"))
    led = (leaders.join(cells.select("node", "unit"), "node").join(centre, "leader")
           .withColumn("away", angle("unit", "centre")).where(F.col("away") <= limit / 2 - SLACK)
           .groupBy("node").agg(F.min(F.struct("leader", "away")).alias("led")))
    members = keep(nodes.select("node", "n").join(led, "node", "left").select(
        "node", "n", F.coalesce("led.leader", "node").alias("ball"), F.coalesce("led.away", F.lit(0.0)).alias("away")),
        "members")
    balls = keep(members.groupBy("ball").agg(F.max("away").alias("radius"), F.sum("n").alias("n"),
                                             F.count("*").alias("n_nodes"))
                 .join(cells.select(F.col("node").alias("ball"), "unit"), "ball"), "balls")

    candidates = _meeting_balls(members, cells, balls, limit)
    side = lambda s: balls.select(*(F.col(c).alias(f"{c}_{s}") for c in balls.columns))
    apart = angle("unit_a", "unit_b")
    reach = F.col("radius_a") + F.col("radius_b")
    measured = keep(candidates.join(side("a"), F.col("a") == F.col("ball_a")).join(side("b"), F.col("b") == F.col("ball_b"))
                    .withColumn("apart", apart).where(F.col("apart") - reach <= limit + SLACK)
                    .select("a", "b", "n_a", "n_b", "n_nodes_a", "n_nodes_b",
                            ((reach > 0) & (F.col("apart") + reach <= limit - SLACK)).alias("all_linked")), "ball-pairs")
    whole = measured.where("all_linked")
    some = keep(_links_of_members(measured.where("NOT all_linked"), members, nodes, least_cosine), "member-links")

    both = lambda pairs: pairs.select(F.col("a").alias("ball"), F.col("n_b").alias("more")).union(
        pairs.select("b", "n_a"))
    by_ball = both(whole).groupBy("ball").agg(F.sum("more").alias("from_balls"))
    by_node = some.groupBy("node").agg(F.sum("links").alias("from_members"))
    groups = components(whole.select("a", "b").union(some.select("a", "b").distinct()))
    labelled = (members.join(balls.select("ball", F.col("n").alias("in_ball")), "ball").join(by_ball, "ball", "left")
                .join(groups, F.col("ball") == groups["node"], "left").drop(groups["node"])
                .join(by_node, "node", "left").join(nodes.select("node", "vector", "id"), "node")
                .select("vector", "id", F.coalesce("label", "ball").alias("label"),
                        (F.col("in_ball") - 1 + F.coalesce("from_balls", F.lit(0))
                         + F.coalesce("from_members", F.lit(0))).cast("long").alias("n_links")))
    labelled = keep(labelled, "labelled")
    names = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    answers = labelled.join(names, "label").select("vector", "n_links", "component_id")
    linked = rows.where(usable).join(answers, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def _meeting_balls(members: DataFrame, cells: DataFrame, balls: DataFrame, limit: float) -> DataFrame:
    """Pairs of balls (``a`` < ``b``) that meet in a cell and may hold linked vectors.

    Each ball sends its centre once to every cell that its vectors lie in or
    visit, rounded to a byte per component; the rounding counts as radius.
    """
    spark = cells.sparkSession
    n_groups = partitions(spark) * GROUPS_PER_PARTITION

    def round_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("unit"))
            code = np.round(x * (127 / np.abs(x).max(axis=1, keepdims=True))) if len(x) else x
            back = code / np.linalg.norm(code, axis=1, keepdims=True)
            off = 2 * np.arcsin(np.minimum(1, np.linalg.norm(x - back, axis=1) / 2))
            yield pa.RecordBatch.from_arrays(
                [batch.column("ball"), pa.array([c.tobytes() for c in code.astype(np.int8)], pa.binary()),
                 pa.array((off + batch.column("radius").to_numpy() + 1e-6).astype(np.float32))], ["ball", "code", "reach"])

    codes = balls.select("ball", "unit", "radius").mapInArrow(round_off, "ball long, code binary, reach float")
    of_ball = cells.join(members.select("node", "ball"), "node")
    lying = of_ball.select("ball", F.explode("own").alias("cell")).distinct()
    visiting = of_ball.select("ball", F.explode(F.concat("own", "visited")).alias("cell")).distinct()

    def crowded(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS).select(
            "cell", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias(name))

    split = keep(crowded(lying, "n_lying").join(crowded(visiting, "n_visiting"), "cell", "full"), "crowded-cells")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """A crowded cell's balls in blocks, each sent to all blocks of the other side."""
        block = F.pmod(F.xxhash64("ball"), F.coalesce(own, F.lit(1))).alias("own_block")
        others = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)).alias("other_block")
        sent = df.join(split, "cell", "left").select("ball", "cell", block, others)
        place = ("own_block", "other_block") if own == "n_lying" else ("other_block", "own_block")
        return (sent.select("ball", F.xxhash64("cell", *(F.col(c).cast("long") for c in place)).alias("cell"))
                .join(codes, "ball").withColumn("part", F.pmod(F.col("cell"), F.lit(n_groups)).cast("int"))
                .select("part", "cell", "ball", "code", "reach").toDF("part", "cell", "ball", "code", "reach"))

    def meet(there: pa.Table, visitors: pa.Table) -> pa.Table:
        found = [np.empty((0, 2), np.int64)]
        if len(there) and len(visitors):
            def sides(table: pa.Table):
                cell = table["cell"].to_numpy()
                order = np.argsort(cell, kind="stable")
                code = np.frombuffer(b"".join(table["code"].to_pylist()), np.int8).reshape(len(table), -1)
                return cell[order], table["ball"].to_numpy()[order], table["reach"].to_numpy()[order], code, order

            cell_h, ball_h, reach_h, code_h, order_h = sides(there)
            cell_v, ball_v, reach_v, code_v, order_v = sides(visitors)
            unit = lambda code: (code := code.astype(np.float32)) / np.linalg.norm(code, axis=1, keepdims=True)
            keys, first = np.unique(cell_h, return_index=True)
            last = np.r_[first[1:], len(cell_h)]
            low, high = np.searchsorted(cell_v, keys, "left"), np.searchsorted(cell_v, keys, "right")
            for i in np.flatnonzero((high - low > 1) | (last - first > 1)):
                h, v = slice(first[i], last[i]), slice(low[i], high[i])
                if low[i] == high[i]:
                    continue
                near = unit(code_v[order_v[v]]) @ unit(code_h[order_h[h]]).T
                widest = limit + reach_h[h].max() + reach_v[v].max() + 1e-3
                row, col = np.nonzero(near >= math.cos(min(math.pi, widest)))
                fits = np.arccos(np.minimum(1, near[row, col])) <= limit + reach_v[v][row] + reach_h[h][col] + 1e-3
                pairs = np.stack([ball_v[v][row[fits]], ball_h[h][col[fits]]], axis=1)
                found.append(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (dealt(lying, "n_lying", "n_visiting").groupBy("part")
            .cogroup(dealt(visiting, "n_visiting", "n_lying").groupBy("part"))
            .applyInArrow(meet, "a long, b long").distinct())


def _links_of_members(pairs: DataFrame, members: DataFrame, nodes: DataFrame, least_cosine: float) -> DataFrame:
    """For pairs of balls that are linked in part: how many vectors of the other ball each ``node`` links to."""
    vectors = members.select("node", "ball", "n").join(nodes.select("node", "vector"), "node")
    keys = ["a", "b", "block_a", "block_b"]
    n_blocks = lambda side: F.ceil(F.col(f"n_nodes_{side}") / BLOCK_ROWS).cast("int")

    def dealt(own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("node"), n_blocks(own)).cast("int").alias(f"block_{own}")
        others = F.explode(F.sequence(F.lit(0), n_blocks(other) - 1)).alias(f"block_{other}")
        return pairs.join(vectors, F.col(own) == F.col("ball")).select(
            "a", "b", mine, others, "node", "n", "vector").select(*keys, "node", "n", "vector").toDF(
            *keys, "node", "n", "vector")

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"node": [], "links": []}
        if len(left) and len(right):
            x, y = matrix(left["vector"]), matrix(right["vector"])
            cosine = (x @ y.T) / (np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(y, axis=1))
            linked = cosine >= least_cosine
            out = {"node": np.r_[left["node"].to_numpy(), right["node"].to_numpy()],
                   "links": np.r_[linked @ right["n"].to_numpy(), left["n"].to_numpy() @ linked]}
        table = pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})
        table = table.filter(pa.array(np.asarray(table["links"]) > 0))
        a, b = (pa.array(np.full(len(table), key[i].as_py()), pa.int64()) for i in (0, 1))
        return pa.table({"a": a, "b": b, "node": table["node"], "links": table["links"]})

    return (dealt("a", "b").groupBy(*keys).cogroup(dealt("b", "a").groupBy(*keys))
            .applyInArrow(compare, "a long, b long, node long, links long"))


def keep_one_of_each_group(vectors: DataFrame, least_cosine: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Keep the vector with the smallest id of every group of near duplicates, with all its columns."""
    groups = similar_vectors(vectors, least_cosine, id_col, vector_col)
    gone = groups.where(~F.col("kept")).select(F.col(id_col).alias("gone")).distinct()
    return vectors.join(gone, vectors[id_col] == gone["gone"], "left_anti")
