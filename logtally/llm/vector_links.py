"""Links between nearly equal embeddings, found with an inverted multi-index.

Vectors are scaled to length one and cut in halves. Each half has its own small codebook, and the
pairs of code words form a grid of cells, far more than either codebook has words. A vector looks
for partners in the cells around it: the two lists of code words, each sorted by how far the
vector lies from crossing into them, are walked together, nearest cells first, until the cells
left could hold no more than a set part of its partners. Whatever it meets there is verified by
cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.components import components
from logtally.session import stored

#: Vectors that the codebooks are fitted on, at most about so many.
SAMPLE = 20_000
#: Vectors wanted in a cell, and most vectors of one side that a task compares at once.
CELL, BLOCK = 64, 512


class Grid(NamedTuple):
    """A codebook for each half, how far its words lie apart, and the squared distance up to which cells are visited."""

    words: tuple[np.ndarray, np.ndarray]
    apart: tuple[np.ndarray, np.ndarray]
    reach: float

    def crossing(self, x: np.ndarray, half: int) -> np.ndarray:
        """Squared distance of each vector's half to the border of each code word; 0 for its own."""
        words = self.words[half]
        cut = x.shape[1] // 2
        x = x[:, :cut] if half == 0 else x[:, cut:]
        far = (words**2).sum(axis=1) - 2 * x @ words.T
        own = far.argmin(axis=1)
        border = np.maximum(far - far[np.arange(len(x)), own][:, None], 0) / (2 * self.apart[half][own])
        border[np.arange(len(x)), own] = 0
        return border**2

    def home(self, x: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        first, second = (self.crossing(x, half).argmin(axis=1) for half in (0, 1))
        return first * len(self.words[1]) + second

    def visits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cells of all visits, nearest cells first."""
        far = [self.crossing(x, half) for half in (0, 1)]
        order = [np.argsort(f, axis=1, kind="stable") for f in far]
        near = [np.take_along_axis(f, o, axis=1) for f, o in zip(far, order)]
        rows, cells = [], []
        for step in range(near[0].shape[1]):
            reached = (near[1] <= self.reach - near[0][:, step : step + 1]) & (near[0][:, step : step + 1] <= self.reach)
            if not reached.any():
                break
            row, column = np.nonzero(reached)
            rows.append(row)
            cells.append(order[0][row, step] * len(self.words[1]) + order[1][row, column])
        return np.concatenate(rows), np.concatenate(cells)


def _apart(words: np.ndarray) -> np.ndarray:
    """Distance between every two code words, in memory for one number each."""
    size = (words**2).sum(axis=1)
    apart = words @ words.T
    apart *= -2
    apart += size[:, None]
    apart += size
    return np.sqrt(np.maximum(apart, 1e-24, out=apart), out=apart)


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    words = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(8):
        own = ((words**2).sum(axis=1) - 2 * x @ words.T).argmin(axis=1)
        count = np.bincount(own, minlength=len(words))
        sums = np.column_stack([np.bincount(own, column, len(words)) for column in x.T]) if x.shape[1] else words * count[:, None]
        words = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], words)
    return words


def fitted(x: np.ndarray, vectors: int, least: float, recall: float) -> Grid:
    """A grid for so many vectors, from a sample of unit vectors.

    Its reach is set by trial: partners at exactly the least cosine are made for the sample, and
    the part ``recall`` of them must lie in visited cells.
    """
    rng, cut = np.random.default_rng(0), x.shape[1] // 2
    size = max(1, min(round((vectors / CELL) ** 0.5), len(x) // 8))
    words = _codebook(x[:, :cut], size, rng), _codebook(x[:, cut:], size, rng)
    grid = Grid(words, (_apart(words[0]), _apart(words[1])), 0.0)
    tried = x[:4000]
    other = rng.standard_normal(tried.shape)
    other -= (other * tried).sum(axis=1)[:, None] * tried
    other /= np.maximum(np.linalg.norm(other, axis=1), 1e-12)[:, None]
    home = grid.home(least * tried + (1 - least**2) ** 0.5 * other)
    first, second = np.divmod(home, len(grid.words[1]))
    rows = np.arange(len(tried))
    return grid._replace(reach=float(np.quantile(grid.crossing(tried, 0)[rows, first] + grid.crossing(tried, 1)[rows, second], recall)) + 1e-9)


def _unit(column: pa.Array | pd.Series) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else np.concatenate(column.to_numpy())
    x = flat.astype(np.float64).reshape(len(column), -1)
    x /= np.abs(x).max(axis=1)[:, None]
    return x / np.linalg.norm(x, axis=1)[:, None]


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches over the links of a matrix."""
    top = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], top).min(axis=0))
        new_left = np.minimum(left, np.where(linked, new_right, top).min(axis=1))
        if (new_right == right).all() and (new_left == left).all():
            return left, right
        left, right = new_left, new_right


def linked_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.98, sample: int = SAMPLE) -> DataFrame:
    """Links every two vectors with a cosine of at least ``least``, and finds what hangs together.

    Takes ``vec_id`` and ``embedding``. Returns the columns of ``vectors`` and ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable over links, itself
    included) and ``kept`` (whether that is its own). Of partners just at ``least``, about the
    part ``recall`` is found, of closer ones more; no link has a smaller cosine.

    Equal vectors are compared once for all of them. Vectors that are null, zero or empty, hold
    null or non-finite components or differ in length from most others link with nothing, nor do
    rows without ``vec_id``. Different vectors under one ``vec_id`` are one item with the links of
    each. Columns named like the new ones are replaced.
    """
    new = ("n_links", "component_id", "kept")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    clean = vectors.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    items = stored(clean.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "distinct-vectors")
    sizes = items.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = vectors.select(F.struct("*").alias("row"), F.when(F.coalesce(usable, F.lit(False)), F.col("embedding")).alias("of"))
    if sizes:
        found = _links(items.where(F.size("vector") == sizes["size"]), sizes["count"], least, recall, sample)
        linked = stored(found.groupBy("a").agg(F.sum("links").alias("links")), "link-counts")
        groups = components(found.select("a", "b"))
        items = items.join(linked, F.col("id") == F.col("a"), "left").join(groups, F.col("id") == F.col("item"), "left")
        items = stored(items.select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component", "id").alias("component")), "linked-vectors")
    else:
        items = items.select("vector", F.col("n").alias("links"), F.col("id").alias("component"))
    done = rows.join(items, F.col("of") == F.col("vector"), "left")
    component = F.coalesce("component", F.col("row.vec_id").cast("long"))
    return done.select(*[F.col("row")[c].alias(c) for c in vectors.columns if c not in new], F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                       component.alias("component_id"), component.eqNullSafe(F.col("row.vec_id")).alias("kept"))


def _links(items: DataFrame, count: int, least: float, recall: float, sample: int) -> DataFrame:
    """``a``, ``links`` (vectors linked with it in one comparison) and ``b`` (an item it hangs together with)."""
    chosen = items.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < max(1, round((1 << 20) * min(1.0, sample / count))))
    fit_on = chosen.select("vector").orderBy(F.xxhash64("vector")).toArrow().column("vector").combine_chunks()
    if not len(fit_on):
        fit_on = items.select("vector").limit(1).toArrow().column("vector").combine_chunks()
    grid = fitted(_unit(fit_on), count, least, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                x = _unit(part.column("vector"))
                home = grid.home(x)
                row, cell = grid.visits(x)
                # two vectors meet once, in the later of their cells
                later = cell >= home[row]
                row, cell = row[later], cell[later]
                order = np.argsort(row, kind="stable")
                begins = np.searchsorted(row[order], np.arange(len(x) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home), pa.ListArray.from_arrays(pa.array(begins), pa.array(cell[order]))], [*part.schema.names, "home", "cells"])

    kind = items.schema["vector"].dataType.simpleString()
    placed = stored(items.mapInArrow(visit, f"vector {kind}, id long, n long, home long, cells array<long>"), "vector-cells")
    homes, guests = placed.drop("cells").withColumnRenamed("home", "cell"), placed.withColumn("cell", F.explode("cells")).drop("cells")
    # cells with many vectors are compared in blocks, so that no task has to hold one
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    counts = stored(blocks(homes, "home_blocks").join(blocks(guests, "guest_blocks"), "cell"), "cell-blocks")
    deal = lambda own, other: [F.pmod(F.xxhash64("id", "vector"), F.col(own)).cast("int").alias(own[:-1]), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])]
    columns = ["cell", "home_block", "guest_block", "guest", "id", "n", "home", "vector"]
    homes = homes.join(counts, "cell").select("*", *deal("home_blocks", "guest_blocks")).withColumns({"guest": F.lit(False), "home": F.col("cell")}).select(columns)
    guests = guests.join(counts, "cell").select("*", *deal("guest_blocks", "home_blocks")).withColumn("guest", F.lit(True)).select(columns)

    def compare(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("id", kind="stable")
        guest, home = table[table.guest], table[~table.guest]
        if not len(guest) or not len(home):
            return pd.DataFrame({"a": [], "links": [], "b": []}).astype("int64")
        linked = _unit(guest.vector) @ _unit(home.vector).T >= least
        a, b = guest.id.to_numpy(), home.id.to_numpy()
        # neighbours in one cell meet twice here, as guest and as host
        linked &= (a[:, None] < b) | ((guest.home != guest.cell).to_numpy()[:, None] & (a[:, None] != b))
        left, right = _roots(linked, a, b)
        out = pd.DataFrame({"a": np.append(a, b), "links": np.append(linked @ home.n.to_numpy(), guest.n.to_numpy() @ linked), "b": np.append(left, right)})
        return out[out.links > 0]

    return stored(homes.union(guests).groupBy("cell", "home_block", "guest_block").applyInPandas(compare, "a long, links long, b long"), "vector-links")
