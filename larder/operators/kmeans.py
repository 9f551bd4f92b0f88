"""Many k-means fits side by side.

A sound choice of k needs dozens of fits from different starts. One after the other they take a
Spark job for each round of each fit; here all fits share a pass over the points in each round.
A task sums its points for every cluster of every fit, so what reaches the driver grows with the
number of clusters, not with the points.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import ship_package


@dataclass
class Fit:
    """One k-means fit: its parameters and, once fitted, its clusters.

    Only a random ``share`` of the points takes part, the same for fits with equal ``sample``.
    """

    k: int
    seed: int
    share: float = 1.0
    sample: int = 0
    centres: np.ndarray | None = None
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0))
    squares: np.ndarray = field(default_factory=lambda: np.zeros(0))  # mean squared length of each cluster's points

    @property
    def cost(self) -> float:
        """Sum of squared distances from the points to their centres."""
        return float((self.sizes * (self.squares - (self.centres**2).sum(1))).sum())


def _draws(ids: np.ndarray, seed: int, step: int) -> np.ndarray:
    """A repeatable number between 0 and 1 for each id, by the finaliser of SplitMix64."""
    offset = (seed * 1_000_003 + step + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
    z = ids.astype(np.int64).view(np.uint64) + np.uint64(offset)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)).astype(float) / (1 << 53) + 2.0**-54


def _members(fit: Fit, ids: np.ndarray) -> np.ndarray:
    return np.ones(len(ids), dtype=bool) if fit.share >= 1 else _draws(ids, fit.sample, 0) < fit.share


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((x - c) ** 2).sum(1) for c in centres], axis=1)


def _pass(points: DataFrame, key: str, cols: list[str], work, schema: str) -> DataFrame:
    """Rows that ``work`` makes of each batch: its key column, ids and coordinates."""

    def run(frames):
        for frame in frames:
            if len(frame):
                yield work(frame["key"], frame["id"].to_numpy(), frame[names].to_numpy(dtype=float))

    names = [f"x{i}" for i in range(len(cols))]
    rows = points.dropna(subset=cols).select(
        F.col(key).alias("key"), F.xxhash64(key).alias("id"), *[F.col(c).cast("double").alias(n) for c, n in zip(cols, names)]
    )
    return rows.mapInPandas(run, schema)


def _seed(points: DataFrame, key: str, cols: list[str], fits: list[Fit]) -> None:
    """k-means++ starts for all fits: each further centre is a point drawn by its squared distance to
    those before. The draw is a race that the point with the smallest time wins, wherever it lies."""
    xs = [f"x{i}" for i in range(len(cols))]
    schema = "fit int, time double, " + ", ".join(f"{x} double" for x in xs)
    for step in range(1, max(f.k for f in fits) + 1):
        open_fits = [(i, f) for i, f in enumerate(fits) if f.k >= step]

        def race(_, ids, x):
            rows = []
            for i, f in open_fits:
                weight = np.ones(len(x)) if f.centres is None else _distances(x, f.centres).min(1)
                with np.errstate(divide="ignore"):
                    time = np.where(_members(f, ids) & (weight > 0), -np.log(_draws(ids, f.seed, step)) / weight, np.inf)
                first = int(time.argmin())
                if np.isfinite(time[first]):
                    rows.append((i, time[first], *x[first]))
            return pd.DataFrame(rows, columns=["fit", "time", *xs])

        winner = F.min(F.struct("time", *xs)).alias("w")
        for row in _pass(points, key, cols, race, schema).groupBy("fit").agg(winner).collect():
            new, fit = np.array([[row["w"][x] for x in xs]]), fits[row["fit"]]
            fit.centres = new if fit.centres is None else np.concatenate([fit.centres, new])


def fit_all(points: DataFrame, key: str, cols: list[str], fits: list[Fit], rounds: int = 300) -> list[Fit]:
    """Fit every one of ``fits`` to the points, until no centre moves or for at most ``rounds`` rounds.

    Rows with a null coordinate take no part. With fewer different points than ``k`` a fit has
    that many clusters; without points it is left out. Pass a stored table: each round reads it.
    """
    ship_package(points.sparkSession)
    _seed(points, key, cols, fits)
    fits = [f for f in fits if f.centres is not None]
    xs = [f"x{i}" for i in range(len(cols))]
    schema = "fit int, cluster int, n double, squares double, " + ", ".join(f"{x} double" for x in xs)
    moving = list(range(len(fits)))
    for _ in range(rounds):
        if not moving:
            break

        def sums(_, ids, x):
            parts, lengths = [], (x**2).sum(1)
            for i in moving:
                member, k = _members(fits[i], ids), len(fits[i].centres)
                label = _distances(x[member], fits[i].centres).argmin(1)
                total = lambda values: np.bincount(label, weights=values, minlength=k)
                found = {"fit": np.full(k, i), "cluster": np.arange(k), "n": total(None).astype(float), "squares": total(lengths[member])}
                parts.append(pd.DataFrame(found | {name: total(x[member, j]) for j, name in enumerate(xs)}))
            return pd.concat(parts)

        clusters = _pass(points, key, cols, sums, schema).groupBy("fit", "cluster").agg(*[F.sum(c).alias(c) for c in ("n", "squares", *xs)])
        before = {i: fits[i].centres for i in moving}
        for i in moving:
            fits[i].centres = fits[i].centres.copy()
            fits[i].sizes, fits[i].squares = np.zeros(len(before[i])), np.zeros(len(before[i]))
        for r in clusters.where("n > 0").collect():  # at most k rows for each fit
            fit, c = fits[r["fit"]], r["cluster"]
            fit.centres[c] = [r[x] / r["n"] for x in xs]
            fit.sizes[c], fit.squares[c] = r["n"], r["squares"] / r["n"]
        moving = [i for i in moving if not np.allclose(before[i], fits[i].centres, rtol=1e-9, atol=1e-12)]
    return fits


def silhouettes(points: DataFrame, key: str, cols: list[str], fits: list[Fit]) -> list[float]:
    """Mean silhouette of each fit by squared distances, -1 where it has a single cluster.

    The mean squared distance from a point to a cluster follows from the cluster's centre and the
    mean squared length of its points, so no two points are compared.
    """

    def score(_, ids, x):
        rows = []
        for i, f in enumerate(fits):
            member, used = _members(f, ids), f.sizes > 0
            if used.sum() < 2 or not member.any():
                continue
            centres, sizes, squares = f.centres[used], f.sizes[used], f.squares[used]
            near = _distances(x[member], centres)
            at = np.arange(len(near)), near.argmin(1)
            mean = near + np.maximum(squares - (centres**2).sum(1), 0)
            own = mean[at] * sizes[at[1]] / np.maximum(sizes[at[1]] - 1, 1)
            mean[at] = np.inf
            other = mean.min(1)
            value = (other - own) / np.maximum(np.maximum(own, other), 1e-300)
            rows.append((i, np.where(sizes[at[1]] > 1, value, 0).sum(), float(len(near))))
        return pd.DataFrame(rows, columns=["fit", "total", "n"])

    sums = _pass(points, key, cols, score, "fit int, total double, n double").groupBy("fit").agg((F.sum("total") / F.sum("n")).alias("s"))
    found = {r["fit"]: r["s"] for r in sums.collect()}
    return [found.get(i, -1.0) for i in range(len(fits))]


def labels(points: DataFrame, key: str, cols: list[str], fits: list[Fit]) -> DataFrame:
    """The nearest cluster of each point in each fit that it takes part in: key, run, label."""
    kind = points.schema[key].dataType.simpleString()

    def nearest(keys, ids, x):
        parts = []
        for i, f in enumerate(fits):
            member = _members(f, ids)
            parts.append(pd.DataFrame({key: keys[member], "run": i, "label": _distances(x[member], f.centres).argmin(1)}))
        return pd.concat(parts)

    return _pass(points, key, cols, nearest, f"`{key}` {kind}, run int, label int")
