"""Near-duplicate embeddings by cover trees.

A cover tree nests vectors in balls of halving radii: the members of a ball lie
within its radius of its centre, and the centres of one level lie further apart
than that. Two trees are compared from their roots down. If two balls are too
far apart for any link, or so close that all their members are linked, the pair
is settled as a whole; only the rest is opened. So the links are exact, and
close copies are counted in balls, not in pairs.

Every vector is placed next to the closest one of a bounded sample, and
neighbours form blocks of bounded size, each with a tree of its own. Pairs of
blocks that may hold links are compared in parallel tasks. These read the stored
blocks again instead of shuffling one copy for each pair, so that disk use grows
with the vectors and not with the pairs. The more the vectors cluster, the more
pairs of blocks fall away. Among vectors without any clusters every block meets
every other, so the work grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import components
from tierline.sources import read_input, written

LEAST_COSINE = 0.95
#: Vectors that all others are placed next to.
SAMPLE = 1024
#: Vectors in a block. A task holds two blocks.
BLOCK = 4096
#: Radii are halved this often before a ball is split into single vectors.
HALVINGS = 20
#: Above the rounding error of a distance between unit vectors.
SLACK = 1e-7
#: Opening a pair of balls costs about as much as comparing this many vectors.
OPENING = 4096
#: Rows of a matrix of cosines that are worked on at a time.
STRIP = 64


class Balls(NamedTuple):
    """Balls of a cover tree, one an entry; the first is the root.

    Ball ``i`` holds the vectors from ``first[i]`` on, ``size[i]`` in all and the
    centre first. Its ``parts[i]`` smaller balls start at ``part[i]``; a single
    vector is its own part.
    """

    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    part: np.ndarray
    parts: np.ndarray

    def within(self, start: int, end: int) -> Balls:
        return Balls(*(column[start:end] for column in self))

    def strips(self, ball: int) -> Iterator[tuple[int, Balls]]:
        """The parts of a ball, some at a time, with the number of the first."""
        end = self.part[ball] + self.parts[ball]
        for at in range(self.part[ball], end, STRIP):
            yield at, self.within(at, min(at + STRIP, end))

    def points(self) -> Balls:
        """The vectors of these neighbouring balls, each as a ball."""
        n = self.size.sum()
        none = np.zeros(n, np.int64)
        return Balls(self.first[0] + np.arange(n), none + 1, np.zeros(n), none, none)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _parts(x: np.ndarray, members: np.ndarray, radius: float) -> list[tuple[np.ndarray, float]]:
    """Balls of at most ``radius`` around members that lie further apart, with their actual radii."""
    parts, x = [], x[members]
    while len(members):
        cosines = x[:STRIP] @ x.T
        free = np.ones(len(members), bool)
        for centre, cosine in enumerate(cosines):
            if free[centre]:
                near = free & (cosine >= 1 - radius**2 / 2)
                near[centre] = False
                others = np.flatnonzero(near)
                reach = float(_distance(cosine[others].min())) if len(others) else 0.0
                parts.append((members[np.append(centre, others)], reach))
                free[others] = free[centre] = False
        members, x = members[free], x[free]
    return parts


def cover_tree(x: np.ndarray) -> tuple[np.ndarray, Balls]:
    """The order in which a tree holds the unit vectors ``x``, and its balls."""
    order = np.arange(len(x))
    balls, levels = [[0, len(x), float(_distance(x @ x[0]).max()), 0, 1]], [0]
    for at, ball in enumerate(balls):
        first, size = ball[:2]
        level, members, parts = levels[at], order[first : first + size], []
        while size > 1 and len(parts) < 2:
            if level == HALVINGS:
                parts = [(members[i : i + 1], 0.0) for i in range(size)]
                break
            parts = _parts(x, members, 0.5**level)
            # The widest first, after that of the centre: single vectors are then compared apart from them.
            parts[1:] = sorted(parts[1:], key=lambda part: -part[1])
            level += 1
        ball[3:] = (len(balls), len(parts)) if parts else (at, 1)
        for part, radius in parts:
            balls.append([first, len(part), radius, 0, 1])
            levels.append(level)
            first += len(part)
        if parts:
            order[ball[0] : first] = np.concatenate([part for part, _ in parts])
    return order, Balls(*(np.array(column) for column in zip(*balls)))


class Links:
    """Links between the unit vectors ``x`` and ``y``, or among ``x`` if ``y`` is None.

    ``of_x`` and ``of_y`` count each vector's links; among ``x``, ``of_x`` has
    all of them, the vector itself included. Linked vectors have the same
    ``group``, which lists those of ``x`` and then those of ``y``.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray | None, least: float):
        self.x, self.y = x, x if y is None else y
        self.least, self.reach = least, float(_distance(np.float64(least)))
        self.of_x, self.of_y = np.zeros(len(x), np.int64), np.zeros(len(self.y), np.int64)
        self.rough_x = x.astype(np.float32)
        self.rough_y = self.rough_x if y is None else y.astype(np.float32)
        self.rounding = (x.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self.offset = 0 if y is None else len(x)
        self.group = np.arange(self.offset + len(self.y))

    def find(self, x_balls: Balls, y_balls: Balls) -> None:
        """Compare both trees from their roots down."""
        pairs = [(0, 0)]
        while pairs:
            p, q = pairs.pop()
            b_at = y_balls.part[q]
            b = y_balls.within(b_at, b_at + y_balls.parts[q])
            for a_at, a in x_balls.strips(p):
                (i, j), opened = self._settled(a, b)
                # Wide balls come first, so those after the last opened one are settled.
                end = opened[1].max(initial=-1) + 1
                if len(opened[0]) * OPENING <= a.size.sum() * b.size[:end].sum():
                    self._record(a, b, i, j)
                    pairs.extend(zip((opened[0] + a_at).tolist(), (opened[1] + b_at).tolist()))
                    continue
                settled = j >= end
                self._record(a, b.within(end, len(b.size)), i[settled], j[settled] - end)
                points, others = a.points(), b.within(0, end).points()
                for at in range(0, len(points.size), STRIP):
                    some = points.within(at, at + STRIP)
                    self._record(some, others, *self._settled(some, others)[0])

    def _settled(self, a: Balls, b: Balls) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Pairs of balls whose members are all linked, and pairs that must be opened."""
        # The widest ball of ``a`` first, so that radii are added up for few pairs.
        furthest = np.minimum(self.reach + a.radius.max() + b.radius + SLACK, 2)
        i, j, cosine = self._close(a, b, 1 - furthest**2 / 2 - SLACK)
        radii = a.radius[i] + b.radius[j]
        away, single = _distance(cosine), (a.size[i] == 1) & (b.size[j] == 1)
        linked = np.where(single, cosine >= self.least, away + radii <= self.reach - SLACK)
        opened = ~single & ~linked & (away <= self.reach + radii + SLACK)
        return (i[linked], j[linked]), (i[opened], j[opened])

    def _close(self, a: Balls, b: Balls, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of balls whose centres have at least the cosine given for that of ``b``, and their cosines."""
        if len(a.size) * len(b.size) > OPENING:
            # Single precision rules out most pairs in half the time.
            rough = self.rough_x[a.first] @ self.rough_y[b.first].T
            i, j = np.divmod(np.flatnonzero(rough >= (least - self.rounding).astype(np.float32)), len(b.size))
            if 2 * len(i) <= len(b.size):  # else copies of their vectors would take more than a block
                cosine = np.einsum("ij,ij->i", self.x[a.first[i]], self.y[b.first[j]])
                near = cosine >= least[j]
                return i[near], j[near], cosine[near]
        cosine = self.x[a.first] @ self.y[b.first].T
        i, j = np.divmod(np.flatnonzero(cosine >= least), len(b.size))
        return i, j, cosine[i, j]

    def _record(self, a: Balls, b: Balls, i: np.ndarray, j: np.ndarray) -> None:
        if not len(i):
            return
        of_a = np.bincount(i, b.size[j], len(a.size)).astype(np.int64)
        of_b = np.bincount(j, a.size[i], len(b.size)).astype(np.int64)
        self.of_x[a.first[0] : a.first[-1] + a.size[-1]] += np.repeat(of_a, a.size)
        self.of_y[b.first[0] : b.first[-1] + b.size[-1]] += np.repeat(of_b, b.size)
        starts = np.flatnonzero(np.diff(i, prepend=-1))
        for ball, partners in zip(i[starts], np.split(j, starts[1:])):
            chosen = np.zeros(len(b.size), bool)
            chosen[partners] = True
            members = np.flatnonzero(np.repeat(chosen, b.size)) + b.first[0] + self.offset
            self._connect(np.append(members, np.arange(a.size[ball]) + a.first[ball]))

    def _connect(self, members: np.ndarray) -> None:
        groups = self.group[members]
        if (groups != groups[0]).any():
            merged = np.zeros(len(self.group), bool)
            merged[groups] = True
            self.group[merged[self.group]] = groups.min()


# ----------------------------------------------------------------- on Spark

_BALLS = "first array<int>, size array<int>, radius array<double>, part array<int>, parts array<int>"
#: ``x`` holds the vectors as they were given, one after the other. ``n_links`` and
#: ``linked_to`` are about links within the block; ``groups`` has ``linked_to`` as places.
_BLOCK = (
    "block int, centre array<double>, ids array<bigint>, n_links array<int>, groups array<int>, "
    f"linked_to array<bigint>, {_BALLS}"
)
#: A vector's links with one other block, or two linked ids ``a`` and ``b``.
_FOUND = "block int, place int, n_links bigint, a bigint, b bigint"


def _filled(column: pa.ChunkedArray | pa.Array, wide: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    length = lists.value_lengths().to_numpy()
    x = np.zeros((len(lists), wide))
    x[np.arange(wide) < length[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return x


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, initial=0, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _closest(centres: np.ndarray) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cell = (_unit(_filled(batch.column("x"), centres.shape[1])) @ centres.T).argmax(axis=1)
                yield batch.append_column("cell", pa.array(cell.astype(np.int32)))

    return place


def _packed(sizes: dict[int, int], rows: int) -> list[tuple[int, int, int]]:
    """Each cell with its first block and its number of blocks: neighbours share
    a block of about ``rows`` vectors, and large cells are spread over several."""
    blocks, block, filled = [], 0, 0
    for cell in sorted(sizes):
        if filled and filled + sizes[cell] > rows:
            block, filled = block + 1, 0
        n = -(-sizes[cell] // rows)
        blocks.append((cell, block, n))
        block, filled = (block + n, 0) if n > 1 else (block, filled + sizes[cell])
    return blocks


def _grown(wide: int, least: float) -> Callable:
    def grow(rows: pa.Table) -> pa.Table:
        """A block with its tree and the links within it."""
        given = _filled(rows.column("x"), wide)
        order, balls = cover_tree(_unit(given))
        given, ids = given[order], rows.column("vec_id").to_numpy()[order]
        x = _unit(given)
        links = Links(x, None, least)
        links.find(balls, balls)
        columns = {
            "centre": x[0],
            "ids": ids,
            "n_links": (links.of_x - 1).astype(np.int32),
            "groups": links.group.astype(np.int32),
            "linked_to": ids[links.group],
            **{name: c if name == "radius" else c.astype(np.int32) for name, c in balls._asdict().items()},
            "x": given.ravel().astype(rows.schema.field("x").type.value_type.to_pandas_dtype()),
        }
        lists = {name: pa.array([column]) for name, column in columns.items()}
        return pa.table({"block": rows.column("block")[:1], **lists})

    return grow


def _compared(wide: int, least: float) -> Callable:
    def links_between(a: pa.StructScalar, b: pa.StructScalar) -> Iterator[pa.RecordBatch]:
        def values(name: str) -> list[np.ndarray]:
            return [side[name].values.to_numpy() for side in (a, b)]

        x, y = (_unit(v.reshape(-1, wide).astype(float)) for v in values("x"))
        columns = zip(*(values(name) for name in Balls._fields))
        trees = [Balls(*(c if c.dtype == float else c.astype(np.int64) for c in tree)) for tree in columns]
        links = Links(x, y, least)
        in_a, in_b = values("groups")
        links.group = np.concatenate([in_a, in_b + len(x)]).astype(np.int64)
        before = np.unique(links.group)
        links.find(*trees)
        for side, counts in ((a, links.of_x), (b, links.of_y)):
            place = np.flatnonzero(counts)
            yield _found(block=np.full(len(place), side["block"].as_py()), place=place, n_links=counts[place])
        # Links within a block are known, so one link joins two groups.
        ids, after = np.concatenate(values("ids")), links.group[before]
        joined = before != after
        yield _found(a=ids[before[joined]], b=ids[after[joined]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            for a, b in zip(pairs.column("a"), pairs.column("b")):
                yield from links_between(a, b)

    return compare


def _found(**columns: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_FOUND``, null in the columns that are not given."""
    rows = len(next(iter(columns.values())))
    kinds = {"block": pa.int32(), "place": pa.int32(), "n_links": pa.int64(), "a": pa.int64(), "b": pa.int64()}
    return pa.record_batch({
        name: pa.array(columns[name]).cast(kind) if name in columns else pa.nulls(rows, kind)
        for name, kind in kinds.items()
    })


def near_duplicate_vectors(
    embeddings: DataFrame, least_cosine: float = LEAST_COSINE, block_rows: int = BLOCK
) -> DataFrame:
    """Link all embeddings whose cosine is at least ``least_cosine``.

    Takes ``vec_id`` (bigint) and ``embedding`` (an array of numbers); other
    columns are ignored. Returns one row per input row: ``vec_id``, ``n_links``
    (how many other rows it is linked with), ``component_id`` (the smallest id
    that links lead to) and ``kept`` (true for that vector).

    Cosines are computed in double precision. Vectors that are null, empty or
    zero, or hold a null or non-finite number, are linked with nothing, and so
    are rows without a ``vec_id``, which have no component and are kept. A
    shorter vector counts as if it ended in zeros. Rows that share a ``vec_id``
    share its component. ``block_rows`` changes no result.
    """
    spark = embeddings.sparkSession
    finite = "forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('inf'))"
    usable = F.expr(f"coalesce(vec_id is not null and {finite} and exists(embedding, v -> v != 0), false)")
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", usable.alias("usable"))
    kind = "x array<float>" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "x array<double>"
    vectors = rows.filter("usable").select("vec_id", F.col("embedding").cast(kind[2:]).alias("x"))
    unlinked = rows.filter("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"))

    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().column("x")
    wide = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    centres = _unit(_filled(sample, wide))
    if wide:
        centres = centres[cover_tree(centres)[0]]
    placed = vectors.mapInArrow(_closest(centres), f"vec_id bigint, {kind}, cell int")
    sizes = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}
    cells = F.broadcast(spark.createDataFrame(_packed(sizes, block_rows), "cell int, block int, n int"))
    # Rounding may place a vector elsewhere this time, even in a cell that was empty.
    block = F.coalesce(F.col("block") + F.pmod(F.xxhash64("vec_id", "x"), F.col("n")), F.lit(0)).cast("int")
    blocks = placed.join(cells, "cell", "left").select("vec_id", "x", block.alias("block"))
    blocks = blocks.groupBy("block").applyInArrow(_grown(wide, least_cosine), f"{_BLOCK}, {kind}")
    blocks = written(blocks, "vector-blocks")

    # Roots first: most pairs of blocks from different clusters end here.
    products = F.zip_with("a.centre", "b.centre", lambda v, w: v * w)
    away = F.sqrt(F.greatest(2 - 2 * F.aggregate(products, F.lit(0.0), lambda s, v: s + v), F.lit(0.0)))
    reach = float(_distance(np.float64(least_cosine))) + SLACK
    near = away <= F.col("a.radius")[0] + F.col("b.radius")[0] + reach
    # This join reads both sides again for each pair of partitions and shuffles neither.
    others = blocks.select(F.struct("*").alias("b")).hint("shuffle_replicate_nl")
    pairs = blocks.select(F.struct("*").alias("a")).join(others, (F.col("a.block") < F.col("b.block")) & near)
    found = pairs.mapInArrow(_compared(wide, least_cosine), _FOUND)
    found = written(found.groupBy("block", "place", "a", "b").agg(F.sum("n_links").alias("n_links")), "vector-links")

    within = blocks.select("block", F.posexplode(F.arrays_zip("ids", "n_links", "linked_to")).alias("place", "v"))
    links = within.select(F.col("v.ids").alias("a"), F.col("v.linked_to").alias("b"))
    groups = components(links.unionByName(found.filter("block is null").select("a", "b")))
    across = found.filter("block is not null").select("block", "place", F.lit(None).alias("vec_id"), "n_links")
    counted = (
        within.select("block", "place", F.col("v.ids").alias("vec_id"), F.col("v.n_links").alias("n_links"))
        .unionByName(across)
        .groupBy("block", "place")
        .agg(F.max("vec_id").alias("vec_id"), F.sum("n_links").alias("n_links"))
    )
    component = F.coalesce("component", "vec_id")
    return (
        counted.select("vec_id", "n_links")
        .unionByName(unlinked)
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", "n_links", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))
    )


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(read_input(spark, data_dir, "embeddings"))
