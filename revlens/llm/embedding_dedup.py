"""Near-duplicate vectors through an inverted multi-index.

Both halves of the vectors have a codebook of their own, fitted on a bounded sample; a pair of codewords is
a cell of the product grid, and every vector lives in the cell of its nearest codewords.  The grid gets finer as
vectors are added, so a cell holds about as many at every size.

From its own cell a vector walks on to the next nearest ones by multi-sequence traversal: the codewords of each half are
sorted by how far the vector would have to move to reach them, and the walk always takes the pair with the least sum.
It ends at a distance within which the target share of partners lives.  That distance is measured on partners
drawn around the sample at the least similarity allowed; closer ones are found more often.  The cells then verify
the cosine in double precision.

Equal vectors are one point with a weight.  A crowded cell is dealt to a grid of tasks with a bounded
number of rows each; a task returns link counts and a spanning forest of its links, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.ngram_join import spanning_links
from revlens.session import stage, work_dir
from revlens.sources.tables import read_table

SAMPLE = 20_000
CELL_POINTS = 32
"""Different vectors that a cell of the grid holds on average."""
RECALL = 0.9999
"""Share of partners at the least similarity allowed that the walk has to reach."""
CELL_ROWS = 2048
"""Rows of a cell that one task compares; larger cells are dealt to several."""
_BLOCK = 1 << 21
_KEY = ["label", "size", "key_a", "key_b"]


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1)[None, :]


def _blocks(size: int, width: int) -> Iterator[slice]:
    """Row ranges whose distances to ``width`` codewords fit in memory."""
    step = max(1, _BLOCK // width)
    return (slice(low, low + step) for low in range(0, size, step))


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_squares(rows[part], centres).argmin(axis=1) for part in _blocks(len(rows), len(centres))])


def _codebook(rows: np.ndarray, words: int) -> np.ndarray:
    """At most ``words`` codewords by Lloyd's algorithm from a fixed start."""
    rows = np.unique(rows, axis=0)
    centres = rows[np.random.default_rng(7).permutation(len(rows))[:words]]
    for _ in range(15):
        nearest = _nearest(rows, centres)
        used, first = np.unique(np.sort(nearest), return_index=True)
        centres[used] = np.add.reduceat(rows[np.argsort(nearest, kind="stable")], first) / np.bincount(nearest)[used][:, None]
    return np.unique(centres, axis=0)


def _moves(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The squared distance that each row has to move until each codeword is nearer than its own, which costs 0."""
    squares = _squares(rows, centres)
    home = squares.argmin(axis=1)
    apart = np.maximum(_squares(centres[home], centres), 0)
    beyond = squares - squares[np.arange(len(rows)), home][:, None]
    return np.divide(beyond**2, 4 * apart, out=np.zeros_like(beyond), where=beyond > 0)


@dataclass
class Grid:
    """The codebooks of both halves, and how far a vector walks."""

    first: np.ndarray
    second: np.ndarray
    reach: float


def fit_grid(sample: np.ndarray, points: int, cosine: float, recall: float = RECALL) -> Grid:
    """The grid for ``points`` vectors of length 1, of which ``sample`` is a part."""
    words = min(math.ceil(math.sqrt(points / CELL_POINTS)), math.ceil(len(sample) / 4))
    half = sample.shape[1] // 2
    grid = Grid(_codebook(sample[:, :half], words), _codebook(sample[:, half:], words), 0.0)
    aside = np.random.default_rng(11).normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partners = cosine * sample + math.sqrt(max(0.0, 1 - cosine**2)) * aside
    moves = np.zeros(len(sample))
    for centres, own, other in ((grid.first, sample[:, :half], partners[:, :half]), (grid.second, sample[:, half:], partners[:, half:])):
        for part in _blocks(len(sample), len(centres)):
            moves[part] += np.take_along_axis(_moves(own[part], centres), _nearest(other[part], centres)[:, None], 1)[:, 0]
    grid.reach = float(np.quantile(moves, recall, method="higher"))
    return grid


def walk(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, places in ``first``, places in ``second``) of the next nearest cell of every row that still has one within ``reach``.

    Both hold a row's costs in ascending order; a cell costs the sum of its two.
    """
    first = first[:, : max(1, int((first <= reach).sum(axis=1).max(initial=0)))]
    second = np.pad(second, ((0, 0), (0, 1)), constant_values=np.inf)
    ahead = np.zeros(first.shape, np.int64)
    rows = np.arange(len(first))
    while len(rows):
        costs = first[rows] + np.take_along_axis(second[rows], ahead[rows], 1)
        place = costs.argmin(axis=1)
        near = costs[np.arange(len(rows)), place] <= reach
        rows, place = rows[near], place[near]
        yield rows, place, ahead[rows, place]
        ahead[rows, place] += 1


def cells_to_visit(rows: np.ndarray, grid: Grid) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, whether the row lives there) for every cell that each row looks into."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
    half = rows.shape[1] // 2
    for part in _blocks(len(rows), max(len(grid.first), len(grid.second))):
        moves = [_moves(rows[part, :half], grid.first), _moves(rows[part, half:], grid.second)]
        order = [np.argsort(m, axis=1, kind="stable") for m in moves]
        sorted_moves = [np.take_along_axis(m, o, 1) for m, o in zip(moves, order)]
        for step, (row, a, b) in enumerate(walk(*sorted_moves, grid.reach)):
            found.append((row + part.start, order[0][row, a] * len(grid.second) + order[1][row, b], np.full(len(row), step == 0)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _visits(points: DataFrame, grids: dict[int, Grid]) -> DataFrame:
    """``points`` once for every cell to look into; ``lives`` marks the own one."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                row, cell, lives = np.arange(len(part)), np.zeros(len(part), np.int64), np.ones(len(part), bool)
                if size in grids:
                    row, cell, lives = cells_to_visit(_unit(part["embedding"]), grids[size])
                yield pa.record_batch([*part.take(pa.array(row)).columns, pa.array(cell), pa.array(lives)], [*batch.schema.names, "cell", "lives"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema)
    return points.mapInArrow(visit, f"{fields}, cell long, lives boolean")


def _verify(visits: DataFrame, cosine: float, folder: str) -> DataFrame:
    """``(point, links, other)``: vectors linked within one task, or (with links 0) an edge of the task's spanning forest."""
    visits = stage(visits, f"{folder}/visits")
    cell = ["label", "size", "cell"]
    crowd = stage(visits.groupBy(*cell).agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("sides")), f"{folder}/crowds")
    dealt = visits.join(crowd, cell)
    part = F.pmod(F.xxhash64("point"), F.col("sides")).cast("int")
    asking = dealt.withColumns({"row": part, "column": F.explode(F.sequence(F.lit(0), F.col("sides") - 1)), "asks": F.lit(True)})
    living = dealt.where("lives").withColumns({"column": part, "row": F.explode(F.sequence(F.lit(0), F.col("sides") - 1)), "asks": F.lit(False)})

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        table = table.select(["point", "copies", "embedding"])
        ask, live = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        ids, others = ask["point"].to_numpy(), live["point"].to_numpy()
        row, column = np.zeros((2, 0), np.int64)
        if len(ids) and len(others):
            row, column = np.nonzero((_unit(ask["embedding"]) @ _unit(live["embedding"]).T >= cosine) & (ids[:, None] != others[None, :]))
        count = np.bincount(row, live["copies"].to_numpy()[column], len(ids)).astype(np.int64)
        nodes, place = np.unique(np.concatenate([ids[row], others[column]]), return_inverse=True)
        both = np.zeros((len(nodes), len(nodes)), bool)
        both[place[: len(row)], place[len(row) :]] = True
        ends = np.array(spanning_links(both | both.T), np.int64).reshape(-1, 2)
        some = count > 0
        return pa.table({
            "point": np.concatenate([ids[some], nodes[ends[:, 0]]]),
            "links": np.concatenate([count[some], np.zeros(len(ends), np.int64)]),
            "other": np.concatenate([ids[some], nodes[ends[:, 1]]]),
        })

    tasks = asking.unionByName(living).select(*cell, "row", "column", "asks", "point", "copies", "embedding")
    return stage(tasks.groupBy(*cell, "row", "column").applyInArrow(compare, "point long, links long, other long"), f"{folder}/found")


def embedding_classes(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``vectors(vec_id, embedding, label)``.

    Two vectors of the same length and label are linked when their cosine is at least ``cosine`` and one's walk leads to the other's
    cell, which misses at most about one partner in ten thousand at that similarity.  A component is
    named by its smallest ``vec_id``, the one to keep.  A vector that is null, empty or zero, holds a null or
    non-finite number, or has no label is linked with nothing.  Equal vectors count as many as they are.  A row
    without ``vec_id`` has no component.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "embeddings")
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast(kind).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    named = rows.withColumns({"size": F.size("embedding"), "key_a": F.when(usable, F.xxhash64("embedding")), "key_b": F.when(usable, F.xxhash64(F.lit(1), "embedding"))})
    groups = named.where("key_a is not null").groupBy(*_KEY).agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
    groups = stage(groups, f"{folder}/groups")
    firsts = named.where("key_a is not null").dropDuplicates(["vec_id"]).join(groups, _KEY).where("vec_id = point")
    points = stage(firsts.select("label", "size", "point", "copies", "embedding"), f"{folder}/points")
    grids = {}
    for usual in points.groupBy("size").count().where(F.col("size") > 1).orderBy(F.desc("count"), "size").limit(1).collect():
        drawn = points.where(F.col("size") == usual["size"]).orderBy(F.xxhash64("point")).limit(SAMPLE).select("embedding").toArrow()
        grids[usual["size"]] = fit_grid(_unit(drawn["embedding"]), usual["count"], cosine)
    found = _verify(_visits(points, grids), cosine, folder)
    links = found.where("links > 0").groupBy("point").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("links = 0").select(F.col("point").alias("a"), F.col("other").alias("b")))
    known = groups.join(links, "point", "left").join(components, groups["point"] == components["node"], "left")
    known = stage(known.select(*_KEY, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "point").alias("component")), f"{folder}/classes")
    joined = named.drop("embedding").join(known, _KEY, "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))


def near_copies_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near copies with its label (cosine of 0.98 or more) and their class."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"), cosine=0.98)
