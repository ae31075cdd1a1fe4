"""The HALS coordinate sweep as a vectorized Arrow batch kernel.

Once the Gram matrix ``B`` of the fixed side and the cross product row ``c``
of every updated row are known, rows are independent, so all inner sweeps run
in one pass over row batches. Components must update in sequence (component
``j`` sees the new values of components ``< j``), which is a short loop over
``j`` with every step vectorized across the rows of the batch.

This module imports only NumPy and PyArrow and is shipped to the Python
workers by value, so executors need not have the package installed.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _matrix(column: pa.Array, rank: int) -> np.ndarray:
    """An Arrow list<double> column of equal-length lists as an (n, rank) array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.array(values, dtype=np.float64).reshape(len(column), rank)


def _list_column(values: np.ndarray) -> pa.Array:
    n, rank = values.shape
    offsets = pa.array(np.arange(0, (n + 1) * rank, rank, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1), type=pa.float64()))


def sweep(x: np.ndarray, c: np.ndarray, b: np.ndarray, sweeps: int) -> np.ndarray:
    """Run ``sweeps`` clamped coordinate sweeps on every row of ``x`` in place.

    For j = 0..k-1 in order: x[j] = max(0, x[j] + (c[j] - B[j]·x) / B[j][j]);
    a component with B[j][j] = 0 is left as it is.
    """
    rank = b.shape[0]
    for _ in range(sweeps):
        for j in range(rank):
            d = b[j, j]
            if d == 0.0:
                continue
            step = (c[:, j] - x @ b[j]) / d
            np.maximum(x[:, j] + step, 0.0, out=x[:, j])
    return x


def _gradient(x: np.ndarray, c: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared projected gradient of some rows, summed by component."""
    g = x @ b - c
    return np.where((g < 0) | (x > 0), g * g, 0.0).sum(axis=0)


@dataclass
class FactorSums:
    """What a half-step needs to know of the fixed side, and where training stands."""

    n: int
    id_bytes: int
    gram: np.ndarray
    colsum: np.ndarray
    #: Squared projected gradient: all of it before the sweeps, by component after them.
    grad_before: float
    grad_after: np.ndarray

    @classmethod
    def of(cls, values, rank: int) -> FactorSums:
        """Read sums in the order of :func:`_sums_column`; no values at all mean an empty table."""
        v = np.asarray(values, dtype=np.float64) if len(values) else np.zeros(3 + rank * rank + 2 * rank)
        gram, colsum, before, after = np.split(v[2:], np.cumsum([rank * rank, rank, 1]))
        return cls(int(v[0]), int(v[1]), gram.reshape(rank, rank), colsum, float(before[0]), after)


def _sums(ids: pa.Array, x: np.ndarray, before: float = 0.0, after: np.ndarray | None = None) -> np.ndarray:
    """The sums over some rows, in the order in which :class:`FactorSums` reads them."""
    after = np.zeros(x.shape[1]) if after is None else after
    return np.concatenate([[len(x), ids.nbytes], (x.T @ x).ravel(), x.sum(axis=0), [before], after])


def _sums_column(ids: pa.Array, x: np.ndarray, before: float = 0.0, after: np.ndarray | None = None) -> pa.Array:
    """Nulls, and the sums over the whole batch in its last row.

    They travel and are stored with the rows, so nobody reads a table again
    for them: one vector of about ``rank²`` numbers for each Arrow batch.
    """
    n = len(x)
    values = _sums(ids, x, before, after)
    offsets = np.append(np.zeros(n, np.int32), np.int32(len(values)))
    return pa.ListArray.from_arrays(pa.array(offsets, mask=np.arange(n + 1) < n - 1), pa.array(values))


def make_sweep_kernel(b, sweeps: int, x_scale=None, fixed_scale=None):
    """Build the ``mapInArrow`` function for one half-step.

    Input batches carry ``id``, ``x`` (current row) and ``c`` (cross product
    row); the two scales turn stored rows into true ones. Output batches carry
    ``id``, ``features`` and ``sums``.
    """
    b = np.asarray(b, dtype=np.float64)
    rank = b.shape[0]

    def kernel(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids, x, c = batch.column("id"), _matrix(batch.column("x"), rank), _matrix(batch.column("c"), rank)
            if x_scale is not None:
                x *= x_scale
            if fixed_scale is not None:
                c *= fixed_scale
            before = _gradient(x, c, b).sum()
            x = sweep(x, c, b, sweeps)
            yield pa.RecordBatch.from_arrays([ids, _list_column(x), _sums_column(ids, x, before, _gradient(x, c, b))], names=["id", "features", "sums"])

    return kernel


def make_sums_kernel(rank: int):
    """Build the ``mapInArrow`` function that adds ``sums`` to rows ``(id, features)``."""

    def kernel(batches):
        for batch in batches:
            if batch.num_rows:
                ids, x = batch.column("id"), _matrix(batch.column("features"), rank)
                yield pa.RecordBatch.from_arrays([ids, _list_column(x), _sums_column(ids, x)], names=["id", "features", "sums"])

    return kernel


# ---- blocks of factor rows and tiles of cells, see nnfactor.operators.tiles ------------------

# Rows that are swept at a time, so that they stay in a core's cache, and rows in an unpacked batch.
_CHUNK = 8192


def _each(batches):
    """The rows of all batches, as dictionaries of Arrow scalars."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield {name: column[row] for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def _numbers(scalar: pa.Scalar, kind=np.float64) -> np.ndarray:
    return np.frombuffer(scalar.as_buffer(), dtype=kind)


def _features(scalar: pa.Scalar, rank: int) -> np.ndarray:
    return _numbers(scalar).reshape(-1, rank)


def _places(ids: pa.Array, among: pa.Array) -> np.ndarray:
    """Where each id stands in ``among``, -1 if nowhere."""
    return pc.index_in(ids, value_set=among).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.intp)


def _columns(x: np.ndarray, ids: pa.Array, wanted: pa.Array, scale=None) -> tuple[np.ndarray, np.ndarray]:
    """The components of the wanted ids as contiguous rows, zeros for unknown and null ones, and which ids are known."""
    places = np.where(wanted.is_valid().to_numpy(zero_copy_only=False), _places(wanted, ids), -1)
    found = x[places] * (1.0 if scale is None else scale)
    found[places < 0] = 0.0
    return np.ascontiguousarray(found.T), places >= 0


def _products(fixed: np.ndarray, at: np.ndarray, to: np.ndarray, ratings: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` updated ids, the sum of its ratings times the fixed rows they belong to."""
    ratings = np.where(np.isnan(ratings), 0.0, ratings)
    found, terms = np.empty((len(fixed), n)), np.empty(len(ratings))
    for component, sums in zip(fixed, found, strict=True):
        np.take(component, at, out=terms, mode="clip")
        terms *= ratings
        sums[:] = np.bincount(to, weights=terms, minlength=n)
    return found.T


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _block(number: int, ids: pa.Array, x: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int32()), _one_list(ids), pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()), _one_list(pa.array(sums, pa.float64()))],
        names=["block", "ids", "x", "sums"],
    )


def _swept(number: int, ids: pa.Array, x: np.ndarray, c: np.ndarray, b: np.ndarray, sweeps: int, rank: int) -> pa.RecordBatch:
    """The block after all sweeps, with its sums. Each ``rank`` components belong to one model."""
    before, after = 0.0, np.zeros(len(b))
    for k in range(0, len(x), _CHUNK):
        for j in range(0, len(b), rank):
            rows, model = slice(k, k + _CHUNK), slice(j, j + rank)
            part, products, own = np.asfortranarray(x[rows, model]), np.asfortranarray(c[rows, model]), b[model, model]
            before += _gradient(part, products, own).sum()
            x[rows, model] = sweep(part, products, own, sweeps)
            after[model] += _gradient(part, products, own)
    return _block(number, ids, x, _sums(ids, x, before, after))


def make_pack_kernel(rank: int):
    """Rows ``(block, id, features)``, sorted by block, into one row for each block."""

    def kernel(batches):
        number, ids, parts = None, [], []
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for a, z in zip(starts, starts[1:], strict=False):
                if a == z:
                    continue
                if ids and blocks[a] != number:
                    x = np.concatenate(parts)
                    yield _block(number, pa.concat_arrays(ids), x, _sums(pa.concat_arrays(ids), x))
                    ids, parts = [], []
                number = int(blocks[a])
                ids.append(batch.column("id").slice(a, z - a))
                parts.append(_matrix(batch.column("features").slice(a, z - a), rank))
        if ids:
            x = np.concatenate(parts)
            yield _block(number, pa.concat_arrays(ids), x, _sums(pa.concat_arrays(ids), x))

    return kernel


def make_unpack_kernel(rank: int, scale):
    """Blocks into rows ``(id, features)``, each row times ``scale``."""

    def kernel(batches):
        for row in _each(batches):
            x, ids = _features(row["x"], rank) * scale, row["ids"].values
            for k in range(0, len(x), _CHUNK):
                yield pa.RecordBatch.from_arrays([ids.slice(k, _CHUNK), _list_column(x[k : k + _CHUNK])], names=["id", "features"])

    return kernel


def make_tile(table: pa.Table) -> pa.Table:
    """All cells of one tile as one row: its distinct ids, and for each cell their places and its numbers."""
    found = {"row": table.column("row").slice(0, 1), "col": table.column("col").slice(0, 1)}
    for name, places in (("user", "users_at"), ("item", "items_at")):
        coded = table.column(name).combine_chunks().dictionary_encode(null_encoding="encode")
        coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
        found[f"{name}s"] = _one_list(coded.dictionary)
        found[places] = pa.array([coded.indices.to_numpy(zero_copy_only=False).astype(np.int32).tobytes()], pa.binary())
    for name in ("rating", "n_rows", "sumsq"):
        numbers = table.column(name).cast(pa.float64()).fill_null(float("nan")).to_numpy()
        found[name] = pa.array([np.ascontiguousarray(numbers).tobytes()], pa.binary())
    return pa.table(found)


def _cells(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _numbers(row["users_at"], np.int32).astype(np.intp), _numbers(row["items_at"], np.int32).astype(np.intp), _numbers(row["rating"])


def make_user_kernel(b, sweeps: int, x_scale, fixed_scale, models: int = 1):
    """User blocks after a half-step, from their tiles with the item block of each, sorted by user block."""
    b = np.asarray(b, dtype=np.float64)
    width = len(b)

    def kernel(batches):
        number = None
        for row in _each(batches):
            if row["row"].as_py() != number:
                if number is not None:
                    yield _swept(number, ids, x, c, b, sweeps, width // models)
                number, ids = row["row"].as_py(), row["ids"].values
                x = _features(row["x"], width) * x_scale
                c = np.zeros_like(x)
            users, items, ratings = _cells(row)
            fixed, _ = _columns(_features(row["y"], width), row["y_ids"].values, row["items"].values, fixed_scale)
            c[_places(row["users"].values, ids)] += _products(fixed, items, users, ratings, len(row["users"].values))
        if number is not None:
            yield _swept(number, ids, x, c, b, sweeps, width // models)

    return kernel


def make_item_products_kernel(rank: int, fixed_scale):
    """What each tile adds to the cross products of its items, from tiles of which the first of each user block has the block."""

    def kernel(batches):
        for row in _each(batches):
            if row["x"].is_valid:
                x, ids = _features(row["x"], rank), row["ids"].values
            users, items, ratings = _cells(row)
            fixed, _ = _columns(x, ids, row["users"].values, fixed_scale)
            found = row["items"].values
            yield _block(row["col"].as_py(), found, _products(fixed, users, items, ratings, len(found)), np.zeros(0))

    return kernel


def make_item_kernel(b, sweeps: int, x_scale, models: int = 1):
    """Item blocks after a half-step: each comes before the products that its tiles add up to."""
    b = np.asarray(b, dtype=np.float64)
    width = len(b)

    def kernel(batches):
        number = None
        for row in _each(batches):
            if row["part"].as_py() == 0:
                if number is not None:
                    yield _swept(number, ids, x, c, b, sweeps, width // models)
                number, ids = row["block"].as_py(), row["ids"].values
                x = _features(row["x"], width) * x_scale
                c = np.zeros_like(x)
            else:
                c[_places(row["ids"].values, ids)] += _features(row["x"], width)
        if number is not None:
            yield _swept(number, ids, x, c, b, sweeps, width // models)

    return kernel


def make_error_kernel(w_scale, h_scale, models: int = 1):
    """Error sums of each tile with its item block, one row for each model. The first tile of each user block has the block."""
    width = len(w_scale)

    def kernel(batches):
        for row in _each(batches):
            if row["x"].is_valid:
                x, ids = _features(row["x"], width), row["ids"].values
            users, items, ratings = _cells(row)
            w, has_w = _columns(x, ids, row["users"].values, w_scale)
            h, has_h = _columns(_features(row["y"], width), row["y_ids"].values, row["items"].values, h_scale)
            known = has_w[users] & has_h[items]
            n, sumsq = _numbers(row["n_rows"]), _numbers(row["sumsq"])
            several = n != 1
            spread = np.maximum(0.0, sumsq - ratings * ratings / n)[several]
            for model in range(models):
                p = np.zeros(len(users))
                for j in range(model * width // models, (model + 1) * width // models):
                    p += w[j][users] * h[j][items]
                miss = n * (ratings / n - p) ** 2
                miss[several] += spread
                sums = [np.nansum(sumsq), np.nansum(miss[known]), np.nansum((ratings - p)[known] ** 2), (p[known] ** 2).sum(), np.nansum(ratings**2), (~known).sum()]
                yield pa.RecordBatch.from_arrays([pa.array([model], pa.int32()), *[pa.array([float(v)]) for v in sums]], names=["model", *ERROR_SUMS])

    return kernel


ERROR_SUMS = ["norm_sq", "row_residual_sq", "cell_residual_sq", "cell_pred_sq", "cell_norm_sq", "missing"]


# ---- ranked lists, see nnfactor.operators.recommend ------------------------------------------

# Users compared at a time, so that their scores stay in a core's cache, and items compared first.
_USERS, _FIRST = 256, 64


class _BestItems:
    """Some users, the items they must not get, and their ``k`` best items so far."""

    def __init__(self, users: pa.Table, k: int, digits: int):
        self.users, self.k, self.digits = users.column("id").to_numpy(), k, digits
        self.x = _matrix(users.column("features"), pc.list_value_length(users.column("features"))[0].as_py())
        self.length = np.sqrt((self.x**2).sum(axis=1))
        seen = users.column("seen").combine_chunks()
        self.seen, codes = np.unique(seen.flatten().to_numpy(zero_copy_only=False).astype(np.int64), return_inverse=True)
        owners = np.repeat(np.arange(len(self.users)), pc.list_value_length(seen).fill_null(0).to_numpy(zero_copy_only=False))
        self.pairs = np.sort(owners * len(self.seen) + codes)
        self.items = np.zeros((len(self.users), k), np.int64)
        self.scores = np.full((len(self.users), k), -np.inf)

    def bars(self) -> np.ndarray:
        """What a score must reach to enter each user's list, less what rounding may change."""
        last = np.where(np.isneginf(self.scores[:, -1]), 0.0, self.scores[:, -1])
        return np.where(np.isneginf(self.scores[:, -1]), -np.inf, last - 2 * 10.0**-self.digits - 1e-12 * np.abs(last))

    def compare(self, items: np.ndarray, y: np.ndarray, at_once: int) -> None:
        """Enter the items that are among a user's best, the longest first, as they raise the bar for the others."""
        length = np.sqrt((y**2).sum(axis=1))
        order = np.argsort(-length)
        items, y, length = items[order], y[order], length[order]
        codes = np.searchsorted(self.seen, items)
        codes[np.append(self.seen, 0)[codes] != items] = len(self.seen)
        start, size = 0, min(_FIRST, at_once)
        while start < len(items):
            part, bars = slice(start, start + size), self.bars()
            # No score exceeds the product of both lengths.
            able = np.flatnonzero(self.length * length[start] * (1 + 1e-12) >= bars)
            if not len(able):
                return
            for k in range(0, len(able), _USERS):
                rows = able[k : k + _USERS]
                scores = self.x[rows] @ y[part].T
                row, column = np.divmod(np.flatnonzero(scores >= bars[rows, None]), scores.shape[1])
                if len(row):
                    self._enter(rows[row], codes[part][column], items[part][column], scores[row, column])
            start, size = start + size, min(4 * size, at_once)

    def _enter(self, rows: np.ndarray, codes: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        if len(self.pairs):
            pairs = rows * len(self.seen) + codes
            new = (codes == len(self.seen)) | (self.pairs[np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)] != pairs)
            rows, items, scores = rows[new], items[new], scores[new]
        changed = np.unique(rows)
        rows = np.concatenate([np.repeat(changed, self.k), rows])
        items = np.concatenate([self.items[changed].ravel(), items])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((items, -np.round(scores, self.digits), rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = place < self.k
        self.items[rows[best], place[best]] = items[order[best]]
        self.scores[rows[best], place[best]] = scores[order[best]]

    def lists(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.scores > -np.inf)
        found = [self.users[row], (place + 1).astype(np.int32), self.items[row, place], self.scores[row, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["user", "position", "item", "score"])


def make_ranking_kernel(k: int, digits: int, at_once: int):
    """The ``k`` best items of every user, from rows ``(part, is_item, id, features, seen)`` sorted by part, its users first."""

    def kernel(batches):
        number, users, best = None, [], None
        for batch in batches:
            part, is_item = batch.column("part").to_numpy(), batch.column("is_item").to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero((np.diff(part) != 0) | (is_item[1:] != is_item[:-1])) + 1).tolist(), len(part)]
            for a, z in zip(starts, starts[1:], strict=False):
                if a == z:
                    continue
                if part[a] != number:
                    if best is not None:
                        yield best.lists()
                    number, users, best = part[a], [], None
                rows = batch.slice(a, z - a)
                if not is_item[a]:
                    users.append(rows)
                elif users:
                    best = best or _BestItems(pa.Table.from_batches(users), k, digits)
                    best.compare(rows.column("id").to_numpy(), _matrix(rows.column("features"), best.x.shape[1]), at_once)
        if best is not None:
            yield best.lists()

    return kernel
