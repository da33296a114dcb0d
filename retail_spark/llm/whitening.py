"""Whitening embeddings: centred, turned to the directions of largest variance, scaled to variance 1.

The corpus is read for its sums, for its covariance and for a check of the
result.  Sums are exact whatever the order of the rows, because entries are held
as whole multiples of 1/1024.  Only tables of the size of the covariance leave
the executors.  The driver finds the leading eigenpairs one by one, by counting
the eigenvalues above a point.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_spark.session import pickle_by_value

pickle_by_value(sys.modules[__name__])

EPSILON = float(np.finfo(float).eps)


def whole_entries(vectors: pa.ListArray, steps: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors hold nothing but finite numbers, and the entries of those, times ``steps`` and rounded down.

    Vectors that are shorter than the longest are filled with zeros.
    """
    sizes = np.diff(vectors.offsets.to_numpy()) * np.array(vectors.is_valid())
    table = np.zeros((len(vectors), sizes.max(initial=0)))
    table[np.arange(table.shape[1]) < sizes[:, None]] = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    usable = np.array(vectors.is_valid()) & np.isfinite(table).all(axis=1)
    with np.errstate(over="ignore"):
        return usable, np.floor(np.clip(table[usable] * steps, -2.0 ** 62, 2.0 ** 62)).astype(np.int64)


def exact(numbers: np.ndarray, largest: int) -> np.ndarray:
    """The same whole numbers, as Python's own if a sum up to ``largest`` leaves 64 bits."""
    return numbers if largest < 1 << 63 else numbers.astype(object)


def size_of(numbers: np.ndarray) -> int:
    return max(map(abs, (int(numbers.max(initial=0)), int(numbers.min(initial=0)))))


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of usable vectors in one partition, then the sums of their entries."""
    rows, sums = 0, np.zeros(0, object)
    for batch in batches:
        _, entries = whole_entries(batch.column(0))
        own = exact(entries, size_of(entries) * len(entries)).sum(axis=0)
        sums = np.pad(sums, (0, max(0, len(own) - len(sums))))
        sums[:len(own)] += own.astype(object)
        rows += len(entries)
    yield pa.RecordBatch.from_arrays([pa.array([[Decimal(int(x)) for x in (rows, *sums)]], pa.list_(pa.decimal128(38, 0)))], ["sums"])


@dataclass
class Whitening:
    """``rows`` vectors with ``sums`` of entries; ``axes`` and ``values`` are eigenpairs of their covariance, largest first.

    Entries are in units of 1/1024.  ``explained`` is each axis' share of the
    whole variance.  ``identity_error`` is how far the covariance of the
    whitened vectors is from the identity at most.
    """

    rows: int
    sums: list[int]
    values: np.ndarray
    axes: np.ndarray
    explained: list[float | None]
    identity_error: float | None = None

    @property
    def mean(self) -> np.ndarray:
        return np.array([x / self.rows for x in self.sums])

    def centred(self, entries: np.ndarray) -> np.ndarray:
        return np.pad(entries, ((0, 0), (0, len(self.sums) - entries.shape[1]))) - self.mean

    def whitened(self, entries: np.ndarray) -> np.ndarray:
        """One coordinate for each axis; not a number where the axis has no variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.values > 0, self.centred(entries) @ self.axes / np.sqrt(self.values), np.nan)

    def deviations(self, entries: np.ndarray) -> list[int]:
        """Each vector's squared distance from the mean, times the square of ``rows``, exactly."""
        entries = np.pad(entries, ((0, 0), (0, len(self.sums) - entries.shape[1])))
        furthest = self.rows * size_of(entries) + max(map(abs, self.sums), default=0)
        apart = exact(entries, furthest ** 2 * max(1, len(self.sums))) * self.rows - np.array(self.sums, object if furthest >= 1 << 63 else None)
        return (apart * apart).sum(axis=1).tolist() if len(self.sums) else [0] * len(entries)


def products(batches: Iterator[pa.RecordBatch], turned: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The sum over one partition of each vector's outer product with itself, a row for each row of that matrix."""
    total = None
    for batch in batches:
        vectors = turned(whole_entries(batch.column(0))[1])
        total = vectors.T @ vectors + (0 if total is None else total)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["line", "sums"])


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up arrays with the same ``line`` as they stream by."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for line, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[line] = sums.values.to_numpy() + total.get(line, 0)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["line", "sums"])


def covariance(vectors: DataFrame, rows: int, turned: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of centred vectors.

    Partitions send partial sums, which are added on executors; the driver gets the finished matrix.
    """
    schema = "line long, sums array<double>"
    lines = vectors.mapInArrow(partial(products, turned=turned), schema).repartition("line").mapInArrow(merged, schema).collect()
    return np.array([r["sums"] for r in sorted(lines, key=lambda r: r["line"])]) / rows


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and neighbouring entries of a matrix with the same eigenvalues, by Householder reflections."""
    matrix = matrix.copy()
    for i in range(len(matrix) - 2):
        mirror = matrix[i + 1:, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            rest = matrix[i + 1:, i:]
            rest -= 2 * np.outer(mirror, mirror @ rest)
            rest = matrix[i:, i + 1:]
            rest -= 2 * np.outer(rest @ mirror, mirror)
    return matrix.diagonal().copy(), matrix.diagonal(1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, point: float) -> int:
    """How many eigenvalues lie above ``point``.

    By Sylvester's law they are as many as the positive pivots of the LDL'
    factors of the matrix less ``point`` times the identity.
    """
    above, pivot = 0, 1.0
    for entry, squared in zip(diagonal.tolist(), [0.0, *(beside ** 2).tolist()]):
        pivot = entry - point - squared / pivot or -EPSILON * (abs(entry) + abs(point)) or -sys.float_info.min
        above += pivot > 0
    return above


def rayleigh(matrix: np.ndarray, near: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """An eigenpair close to ``near`` with an axis at right angles to those ``found``, by Rayleigh quotient iteration."""
    axis = np.random.default_rng(found.shape[1]).standard_normal(len(matrix))
    value, best = near, np.inf
    for attempt in range(30):
        try:
            axis = np.linalg.solve(matrix - value * np.eye(len(matrix)), axis)
        except np.linalg.LinAlgError:  # the value is exact: a little beside it, the matrix can be solved
            axis = np.linalg.solve(matrix - (value + EPSILON * scale) * np.eye(len(matrix)), axis)
        for _ in range(2):
            axis -= found @ (found.T @ axis)
            axis /= np.linalg.norm(axis)
        if attempt:  # the first step only turns the axis towards the eigenvalues nearby
            value = float(axis @ matrix @ axis)
            error = np.linalg.norm(matrix @ axis - value * axis)
            if error >= best / 2 and best < 1e-10 * scale:
                break
            best = min(best, error)
    return value, axis


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit axes, as columns.

    Bisection narrows the range of each number in turn until it holds one
    eigenvalue, which Rayleigh quotient iteration then finds; a result outside
    the range is refused and the range narrowed further.  Eigenvalues that
    double precision cannot tell apart get axes at right angles.  Counts on both
    sides of each value certify its number.
    """
    count = min(count, len(matrix))
    diagonal, beside = tridiagonal(matrix)
    widths = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside)) if len(matrix) else np.zeros(0)
    scale = float((np.abs(diagonal) + widths).max(initial=0))
    slack = 8 * len(matrix) * EPSILON * scale
    values, axes = np.zeros(count), np.eye(len(matrix))[:, :0]
    if not scale:
        return values, np.eye(len(matrix))[:, :count]
    for number in range(1, count + 1):
        low, high = -scale - slack, scale + slack
        while True:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, beside, middle) >= number else (low, middle)
            narrow = high - low <= slack
            if narrow or count_above(diagonal, beside, low) - count_above(diagonal, beside, high) == 1:
                value, axis = rayleigh(matrix, (low + high) / 2, axes, scale)
                if low - slack <= value <= high + slack:
                    break
                if narrow:
                    raise ArithmeticError(f"eigenvalue {number} lies near {middle}, but no axis was found for it")
        if not count_above(diagonal, beside, value + 2 * slack) < number <= count_above(diagonal, beside, value - 2 * slack):
            raise ArithmeticError(f"{value} is not eigenvalue {number}")
        values[number - 1], axes = value, np.column_stack([axes, axis])
    return np.where(values > slack, values, 0), axes


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """Learn from the array column ``column`` how to whiten it.

    Null vectors and those that hold a null or a number that is not finite are
    ignored; shorter ones are filled with zeros.  Entries beyond 2^52 in size
    count as that large.  There are at most as many components as entries.
    """
    entries = vectors.select(column)
    sums = (entries.mapInArrow(add_up, "sums array<decimal(38,0)>").select(F.posexplode("sums").alias("at", "part"))
            .groupBy("at").agg(F.sum("part").alias("part")).orderBy("at").collect())
    rows, *sums = [int(r["part"]) for r in sums] or [0]
    model = Whitening(rows, sums, np.zeros(0), np.zeros((len(sums), 0)), [])
    if not rows or not sums:
        return model
    matrix = covariance(entries, rows, model.centred)
    model.values, model.axes = leading_eigenpairs((matrix + matrix.T) / 2, components)
    whole = float(matrix.trace())
    model.explained = [float(value / whole) if whole else None for value in model.values]
    varied = Whitening(rows, sums, model.values[model.values > 0], model.axes[:, model.values > 0], [])
    if len(varied.values):
        result = covariance(entries, rows, varied.whitened)
        model.identity_error = float(np.abs(result - np.eye(len(result))).max())
    return model


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add ``whitened``, a coordinate for each component, and ``deviation`` to every row with a usable vector.

    Rows whose vector the fit ignores are left out, and repeated rows stay.  ``deviation`` is the exact
    squared distance from the mean in units of 1/1024, times the square of the
    number of vectors; it is null beyond 38 digits.  Coordinates along a
    direction without variance are null.  Other columns are kept; columns
    named like the new ones are replaced.
    """
    others = vectors.drop("whitened", "deviation") if column not in ("whitened", "deviation") else vectors.select(
        *[c for c in vectors.columns if c == column or c not in ("whitened", "deviation")])
    kept = [c for c in others.columns if c not in ("whitened", "deviation")]
    schema = T.StructType([*[others.schema[c] for c in kept], T.StructField("deviation", T.DecimalType(38, 0)),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, entries = whole_entries(batch.column(column))
            rows = batch.filter(pa.array(usable)).select(kept)
            far = [Decimal(x) if x < 10 ** 38 else None for x in model.deviations(entries)]
            white = pa.array(model.whitened(entries).reshape(-1), from_pandas=True)
            ends = pa.array(np.arange(len(entries) + 1) * len(model.values), pa.int32())
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(far, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, white)],
                                             schema.names)

    return others.mapInArrow(run, schema)
