"""k-means segmentation with restarts, deterministic segment numbering.

Rows are first counted per distinct point.  One pass over these points then
serves every number of segments and every restart at once, so a choice among
ten numbers of segments costs about as many jobs as a single fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Points whose distances to the centres are held at once.
SLICE = 4096
#: Centres that move less than this share of the largest coordinate stand still.
STILL = 1e-12
#: Starts drawn for each restart; it goes on from the best of them.
TRIES = 8


def _complete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _weighted_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct points x with the number of rows at each, and a hash that chance is drawn from."""
    names = [f"x{i}" for i in range(len(features))]
    data = _complete(df, features).select(*[F.col(c).cast("double").alias(n) for c, n in zip(features, names)])
    return data.groupBy(*names).agg(F.count(F.lit(1)).cast("double").alias("weight")).select(
        F.array(*names).alias("x"), "weight", F.xxhash64(*names).alias("hash"))


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for pdf in batches:
        for at in range(0, len(pdf), SLICE):
            part = pdf.iloc[at:at + SLICE]
            yield np.stack(part["x"].to_list()), part["weight"].to_numpy(), part["hash"].to_numpy()


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    out = np.zeros((len(x), len(centres)))
    for values, places in zip(x.T, centres.T):
        out += (values[:, None] - places) ** 2
    return out


def _chance(hashes: np.ndarray, *salt: int) -> np.ndarray:
    """A number between 0 and 1 for each hash, the same however rows are dealt to tasks."""
    odd, start = np.random.default_rng(salt).integers(0, 2 ** 63, 2, dtype=np.uint64)
    mixed = (hashes.view(np.uint64) ^ start) * (odd | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * (odd | np.uint64(1))
    return ((mixed >> np.uint64(11)) + 0.5) / 2.0 ** 53


def _starts(points: DataFrame, sizes: Sequence[int], seed: int) -> list[np.ndarray]:
    """k-means++ starts: each next centre is a row drawn by its squared distance to the nearest one so far.

    The point with the least of exponential waiting times at these rates is
    such a draw, and the least of all tasks' least is one too.  A model gets
    fewer centres if there are fewer distinct points.
    """
    centres: list[list] = [[] for _ in sizes]
    for number in range(max(sizes)):
        open_models = {m: np.array(centres[m]) for m, k in enumerate(sizes) if k > number == len(centres[m])}
        if not open_models:
            break

        def draw(batches: Iterator[pd.DataFrame], models=open_models, number=number) -> Iterator[pd.DataFrame]:
            for x, weight, hashes in _slices(batches):
                rows = []
                for m, known in models.items():
                    rate = weight * _squared_distances(x, known).min(axis=1) if number else weight
                    wait = np.full(len(x), np.inf)
                    np.divide(-np.log(_chance(hashes, seed, m, number)), rate, out=wait, where=rate > 0)
                    first = wait.argmin()
                    if wait[first] < np.inf:
                        rows.append((m, wait[first], x[first].tolist()))
                yield pd.DataFrame(rows, columns=["model", "wait", "x"])

        drawn = points.mapInPandas(draw, "model int, wait double, x array<double>")
        for row in drawn.groupBy("model").agg(F.min_by("x", "wait").alias("x")).collect():
            centres[row["model"]].append(row["x"])
    return [np.array(c) for c in centres]


def _sums(points: DataFrame, models: dict[int, np.ndarray]) -> pd.DataFrame:
    """Per model and centre: rows nearest to it, the sums of their coordinates and of their squared distances."""
    width = next(iter(models.values())).shape[1]
    names = ["weight", "cost"] + [f"s{i}" for i in range(width)]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {m: np.zeros((len(c), len(names))) for m, c in models.items()}
        for x, weight, _ in _slices(batches):
            for m, known in models.items():
                distance = _squared_distances(x, known)
                nearest = distance.argmin(axis=1)
                values = [weight, weight * distance[np.arange(len(x)), nearest], *(weight * x.T)]
                totals[m] += np.column_stack([np.bincount(nearest, v, len(known)) for v in values])
        for m, total in totals.items():
            yield pd.DataFrame(total, columns=names).assign(model=m, centre=np.arange(len(total)))

    partial = points.mapInPandas(add, ", ".join(f"{n} double" for n in names) + ", model int, centre int")
    return partial.groupBy("model", "centre").agg(*[F.sum(n).alias(n) for n in names]).toPandas()


def kmeans_models(df: DataFrame, features: Sequence[str], ks: Sequence[int], restarts: int = 10, max_iter: int = 300,
                  seed: int = 0) -> dict[int, tuple[float, list[tuple[float, ...]]]]:
    """For each k the best of ``restarts`` k-means fits: within-cluster sum of squares, and centres in sorted order.

    Rows with a null feature are left out.  All fits move together, one job
    an iteration; those whose centres stand still are done.  Without rows
    there are no centres and the sum is 0.
    """
    sizes = [k for k in ks for _ in range(restarts if k > 1 else 1)]
    points = _weighted_points(df, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        drawn = {m: c for m, c in enumerate(_starts(points, np.repeat(sizes, TRIES).tolist(), seed)) if len(c)}
        first = _sums(points, drawn).groupby("model")["cost"].sum() if drawn else {}
        tries = [range(m * TRIES, (m + 1) * TRIES) for m in range(len(sizes))] if drawn else []
        centres = [drawn[min(group, key=first.get)] for group in tries]
        costs = np.zeros(len(sizes))
        moving = dict(enumerate(centres))
        for _ in range(max_iter):
            if not moving:
                break
            for m, sums in _sums(points, moving).groupby("model"):
                held = sums[sums["weight"] > 0]
                moved = centres[m].copy()
                moved[held["centre"]] = held.filter(regex=r"^s\d").to_numpy() / held[["weight"]].to_numpy()
                costs[m] = sums["cost"].sum()
                if np.abs(moved - centres[m]).max() <= STILL * np.abs(moved).max():
                    del moving[m]
                else:
                    centres[m] = moving[m] = moved
    finally:
        points.unpersist()
    best = {k: min((m for m, size in enumerate(sizes) if size == k), key=lambda m: costs[m]) for k in ks}
    return {k: (float(costs[m]), sorted(tuple(map(float, c)) for c in centres[m]) if centres else []) for k, m in best.items()}


def kmeans_fit(df: DataFrame, features: Sequence[str], k: int, restarts: int = 10, max_iter: int = 300, seed: int = 0):
    """(wcss, centres) of the best fit; centres are sorted, so segment numbers don't depend on the solver's order."""
    return kmeans_models(df, features, [k], restarts, max_iter, seed)[k]


def assign_segments(df: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]],
                    segment: str = "segment") -> DataFrame:
    """Nearest centroid per row (ties to the lower segment), segments numbered from 1.

    The k centroids are literals in the projection, so assignment is a
    narrow, codegen'd map with no join.
    """
    cands = []
    for i, c in enumerate(centers, start=1):
        dist = None
        for f, v in zip(features, c):
            term = F.pow(F.col(f).cast("double") - F.lit(v), 2)
            dist = term if dist is None else dist + term
        cands.append(F.struct(dist.alias("d"), F.lit(i).alias("s")))
    best = F.least(*cands) if len(cands) > 1 else cands[0]
    return _complete(df, features).withColumn(segment, best["s"])


def kmeans_segments(df: DataFrame, features: Sequence[str], k: int, centroid_names: Sequence[str],
                    restarts: int = 10, max_iter: int = 300, seed: int = 0) -> DataFrame:
    """Segment rows with the best of several k-means runs and attach each segment's centroid."""
    _, centers = kmeans_fit(df, features, k, restarts, max_iter, seed)
    centers = centers or [(0.0,) * len(features)]           # no rows to segment
    out = assign_segments(df, features, centers)
    for j, name in enumerate(centroid_names):
        lookup = F.create_map(*[x for i, c in enumerate(centers, start=1) for x in (F.lit(i), F.lit(c[j]))])
        out = out.withColumn(name, F.element_at(lookup, F.col("segment")))
    return out


def kmeans_elbow(df: DataFrame, features: Sequence[str], ks: Sequence[int] = range(1, 11),
                 restarts: int = 10, max_iter: int = 300, seed: int = 0) -> list[tuple[int, float]]:
    """Within-cluster sum of squares of the best restart for each k."""
    return sorted((k, cost) for k, (cost, _) in kmeans_models(df, features, ks, restarts, max_iter, seed).items())
