"""Near-duplicate vectors: cosine products within k-means cells, one vector kept per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.components import connected_components
from stratus.session import stored

#: Vectors that the centres are fitted on, at most; every vector is then assigned and compared.
SAMPLE = 20_000
#: Numbers per block of vectors; a product of two blocks is one group of work, however large a cell is.
BLOCK = 2_000_000
#: Cosines that are computed at once.
TILE = 4_000_000
#: Other cells that a vector visits on average, at most; with more, there are too many cells for these vectors.
VISITS = 1.0


def _pieces(units: np.ndarray, others: int) -> Iterator[np.ndarray]:
    """The rows in pieces whose products with ``others`` vectors fit a tile."""
    step = max(1, TILE // max(1, others))
    return (units[start:start + step] for start in range(0, len(units), step))


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Unit centres of ``cells`` clusters of unit vectors; fewer if there are fewer vectors."""
    if not len(units):
        return np.zeros((0, 0))
    centres = units[np.random.default_rng(seed).permutation(len(units))[:cells]]
    for _ in range(rounds):
        nearest = np.concatenate([(some @ centres.T).argmax(axis=1) for some in _pieces(units, len(centres))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def cells_of(units: np.ndarray, centres: np.ndarray, min_cosine: float) -> list[list[int]]:
    """For each unit vector its nearest centre, then the later ones that a vector linked with it can be nearest to.

    A vector nearest to c is on c's side of the plane between c and any centre
    a. One nearest to a can link with it only if the sine of its own angle to
    that plane is at most that of the largest angle between linked vectors.
    """
    cosines = units @ centres.T
    home = cosines.argmax(axis=1)
    used, at = np.unique(home, return_inverse=True)
    apart = np.stack([np.linalg.norm(centres - centres[a], axis=1) for a in used])
    reach = np.sqrt(max(0.0, 1 - max(0.0, min_cosine) ** 2))
    near = cosines[np.arange(len(units)), home][:, None] - cosines <= reach * apart[at] + 1e-9
    near &= np.arange(len(centres)) > home[:, None]
    return [[int(a), *np.flatnonzero(others).tolist()] for a, others in zip(home, near)]


def _units(vectors: pd.DataFrame) -> np.ndarray:
    """The vectors of rows (embedding, norm), all of one length, as rows of length 1 in double precision."""
    return np.stack(vectors["embedding"].to_numpy()).astype(np.float64) / vectors["norm"].to_numpy()[:, None]


def useful_centres(units: np.ndarray, cells: int, min_cosine: float) -> np.ndarray:
    """At most ``cells`` centres, so few that a vector visits :data:`VISITS` other cells or fewer on average.

    Vectors without clusters lie near the borders of most cells. More cells then
    save no comparisons, and each visit moves a copy of the vector.
    """
    while True:
        centres = spherical_kmeans(units, cells)
        if cells <= 1 or not len(units):
            return centres
        visited = sum(len(found) - 1 for some in _pieces(units[:2000], cells) for found in cells_of(some, centres, min_cosine))
        if visited <= VISITS * len(units[:2000]):
            return centres
        cells //= 2


def block_links(some: np.ndarray, others: np.ndarray | None, copies: np.ndarray, min_cosine: float
                ) -> tuple[np.ndarray, np.ndarray]:
    """(links, roots) of unit vectors: how many vectors each links with, and the first row that its links lead to.

    Each of ``some`` is compared with each of ``others``, or with the rest of
    ``some`` if that is None. The results have the rows of both, one after the
    other, as ``copies`` has, which says how often each occurs.
    """
    shift = 0 if others is None else len(some)
    right = some if others is None else others
    links, roots, start = np.zeros(len(copies)), np.arange(len(copies)), 0
    for left in _pieces(some, len(right)):
        rows, columns = np.nonzero(left @ right.T >= min_cosine)
        rows, columns = rows + start, columns + shift
        start += len(left)
        apart = rows != columns
        rows, columns = rows[apart], columns[apart]
        links += np.bincount(rows, copies[columns], len(links))
        if shift:
            links += np.bincount(columns, copies[rows], len(links))
        linked, first = np.unique(rows, return_index=True)
        for row, met in zip(linked, np.split(columns, first[1:])):
            if len(joined := np.unique(np.append(roots[met], roots[row]))) > 1:
                roots[np.isin(roots, joined)] = joined[0]
    return links.astype(np.int64), roots


def _points(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors with their norm, the smallest vec_id and the number of copies.

    ``a`` and ``b`` are two hashes that stand for the vector where its numbers are not needed.
    """
    norm = "sqrt(aggregate(embedding, 0D, (s, x) -> s + double(x) * double(x)))"
    return vectors.where("label IS NOT NULL AND embedding IS NOT NULL").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("point"), F.count("*").alias("copies")).withColumn("norm", F.expr(norm)).where(
        "norm > 0 AND norm < double('Infinity') AND NOT exists(embedding, x -> x IS NULL)").select(
        "label", *_hashes(), "point", "copies", "norm", "embedding")


def _hashes() -> list[Column]:
    return [F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")]


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, cell_size: int = 500) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors with equal labels link at a cosine of ``min_cosine`` or more, taken
    in double precision. n_links counts the other vectors linked directly,
    component_id is the smallest vec_id that links lead to, and kept marks it.
    Equal vectors are compared as one and counted as often as they occur. A
    vector links with nothing if it or its label is null, if all its components
    are zero, or if one is null or not finite.

    Centres are fitted on a bounded sample (:data:`SAMPLE`), about one per
    ``cell_size`` vectors, or fewer if the vectors have no such clusters
    (:func:`useful_centres`). Each vector is at home in the cell of its nearest
    centre and visits each later cell in which a vector linked with it can be at
    home (:func:`cells_of`). Visitors are compared with those at home only, so
    every linked pair is found, and found once. Cells are cut into blocks, so no
    task holds more than two blocks and no pairs are written.
    """
    points = stored(_points(vectors), "vector-points")
    total = points.count()
    sample = points.orderBy(F.xxhash64("point")).limit(SAMPLE).select("embedding", "norm").toPandas()
    lengths = sample["embedding"].map(len)
    width = int(lengths.mode()[0]) if len(sample) else 0
    fitted = _units(sample[lengths == width]) if len(sample) else np.zeros((0, 0))
    centres = useful_centres(fitted, min(max(1, round(total / cell_size)), len(fitted) // 4 + 1), min_cosine)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = [[-1]] * len(batch)  # vectors of another length form one cell of their own
            usual = np.flatnonzero(batch["embedding"].map(len) == width)
            for at in _pieces(usual, len(centres)):
                for n, found in zip(at, cells_of(_units(batch.iloc[at]), centres, min_cosine)):
                    cells[n] = found
            yield batch.assign(cells=cells)

    kind = points.schema["embedding"].dataType.simpleString()
    members = points.select("label", "point", "copies", "norm", "embedding").mapInPandas(
        assign, f"label int, point long, copies long, norm double, embedding {kind}, cells array<int>").select(
        "label", F.size("embedding").alias("width"), "point", "copies", "norm", "embedding",
        F.posexplode("cells").alias("visit", "cell"))
    sizes = stored(members.groupBy("label", "width", "cell").agg(
        F.ceil(F.count_if(F.col("visit") == 0) * F.col("width") / BLOCK).alias("homes"),
        F.ceil(F.count_if(F.col("visit") > 0) * F.col("width") / BLOCK).alias("visits")).where("homes > 0"), "cell-sizes")
    work = members.join(F.broadcast(sizes), ["label", "width", "cell"]).withColumn("block", F.expr(
        "IF(visit = 0, pmod(xxhash64(point), homes), homes + pmod(xxhash64(point), visits))")).withColumn(
        "other", F.explode(F.expr("sequence(0L, IF(visit = 0, homes + visits, homes) - 1)"))).select(
        "label", "width", "cell", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("col"),
        "block", "point", "copies", "norm", "embedding")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        row, col = key[3], key[4]
        group = group.sort_values(["block", "point"], ignore_index=True)
        units, first = _units(group), int((group["block"] == row).sum())
        links, roots = block_links(units[:first], None if row == col else units[first:], group["copies"].to_numpy(), min_cosine)
        points = group["point"].to_numpy()
        return pd.DataFrame({"point": points, "links": links, "root": points[roots]})[links > 0]

    found = stored(work.groupBy("label", "width", "cell", "row", "col").applyInPandas(
        compare, "point long, links long, root long"), "vector-links")
    components = connected_components(found.select("point", "root"))
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    judged = points.join(links, "point", "left").join(
        components.withColumnRenamed("node", "point"), "point", "left").select(
        "label", "a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "point").alias("component"))
    return vectors.select("vec_id", "label", *_hashes()).join(judged, ["label", "a", "b"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
