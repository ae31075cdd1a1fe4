"""HALS training as a driver loop of distributed DataFrame jobs.

One round updates the item factors ``H`` with the user factors ``W`` fixed,
rescales so every item component sums to one (``W`` takes the inverse
scale), then updates ``W`` with ``H`` fixed and rescales so every user
component sums to one. A half-step adds up the cross products of
every updated id and runs the coordinate sweeps, both in Arrow kernels over
tiles of the matrix, see :mod:`nnfactor.operators.tiles`. With a negative
broadcast limit it joins and groups the cells one by one instead, which
needs no memory for whole tiles.
The result is written as Parquet under the checkpoint folder, which cuts the
lineage and survives lost executors.

The kernel writes partial sums among the rows: the Gram matrix, column sums,
size and gradient that the next half-step needs. The executors add them up,
and one row of them reaches the driver.

The cells themselves stay where they are cached.

Rescaling never rewrites a table. Each side keeps a scale vector and the
logical factors are ``stored · scale``; the kernel applies it.

Runs that differ only by their seeds can train together: their factors stand
side by side in one table, so each half-step reads the cells once for all of them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from threading import Barrier, Lock

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nnfactor.functions.arrays import scale_sql
from nnfactor.operators.factors import (
    factor_broadcast_limit,
    factor_bytes,
    half_step,
    init_factors,
    safe_scale,
    start_from,
    total_sums,
    with_sums,
)
from nnfactor.operators.kernels import FactorSums
from nnfactor.operators.layouts import CellLayouts
from nnfactor.operators.metrics import projected_gradient_norm
from nnfactor.storage import Scratch, list_names, path_exists, read_text, write_text_whole

USER, ITEM = "user", "item"


@dataclass
class SideState:
    """One factor table: stored rows, the scale that makes them logical, and their sums."""

    table: DataFrame
    path: str
    scale: np.ndarray
    sums: FactorSums
    #: Reads the table where it holds blocks.
    unpack: Callable[[DataFrame, np.ndarray], DataFrame] | None = None
    #: Models in the table, one's components after the other's.
    models: int = 1

    def factors(self) -> DataFrame:
        """The logical factor table ``(id, features)``."""
        if self.unpack is not None:
            return self.unpack(self.table, self.scale)
        return self.table.select("id", F.expr(scale_sql("features", self.scale.tolist())).alias("features"))

    def logical_gram(self) -> np.ndarray:
        """The Gram matrix of the logical factors; components of different models have nothing in common."""
        rank = len(self.scale) // self.models
        return self.sums.gram * np.outer(self.scale, self.scale) * np.kron(np.eye(self.models), np.ones((rank, rank)))

    def n_bytes(self) -> int:
        """The table's size in memory, ids included."""
        return factor_bytes(self.sums.n, len(self.scale), self.sums.id_bytes)

    def rescaled(self, factor: np.ndarray) -> SideState:
        return replace(self, scale=self.scale * factor)


def model_errors(layouts: CellLayouts, w: SideState, h: SideState) -> list[dict[str, float]]:
    """For each model, the sums of :func:`nnfactor.operators.metrics.error_sums` and, as ``all_pred_sq``, that of all squared predictions."""
    if w.unpack is None:
        found = [dict(layouts.error_sums(w.factors(), h.factors(), len(w.scale)))]
    else:
        found = layouts.tiles().block_error_sums(w.table, h.table, w.scale, h.scale, w.models)
    of_all = (w.logical_gram() * h.logical_gram()).sum(axis=1).reshape(w.models, -1).sum(axis=1)
    return [sums | {"all_pred_sq": float(squares)} for sums, squares in zip(found, of_all, strict=True)]


class Together:
    """Runs over one matrix, each in a thread of its own, that differ only by their seeds and train in the same Spark jobs."""

    def __init__(self, runs: int):
        self.runs = runs
        self._seeds: list[int] = []
        self._lock, self._begun, self._trained = Lock(), Barrier(runs), Future()

    def train(self, seed: int, train_all: Callable[[Sequence[int]], list[TrainResult]]) -> TrainResult:
        """Wait until every run is here, train all of them and return this one's result."""
        with self._lock:
            place = len(self._seeds)
            self._seeds.append(seed)
        self._begun.wait()
        if place == 0:
            try:
                self._trained.set_result(train_all(self._seeds))
            except BaseException as error:
                self._trained.set_exception(error)
        return self._trained.result()[place]

    def give_up(self) -> None:
        """Let the others fail instead of waiting for a run that never comes."""
        self._begun.abort()


class _Shared:
    """What runs that trained together have in common: their tables, and the errors from one pass over the cells."""

    def __init__(self, scratch: Scratch, errors: Callable[[], list[dict[str, float]]], runs: int):
        self.scratch, self.left = scratch, runs
        self._find, self._errors, self._lock = errors, None, Lock()

    def errors(self) -> list[dict[str, float]]:
        with self._lock:
            if self._errors is None:
                self._errors = self._find()
            return self._errors

    def release(self) -> None:
        with self._lock:
            self.left -= 1
            if self.left == 0:
                self.scratch.close()


@dataclass
class TrainResult:
    """Final factors of a run, with what the run observed along the way."""

    user_factors: DataFrame
    item_factors: DataFrame
    rounds: int
    user_bytes: int
    item_bytes: int
    history: list[dict] = field(default_factory=list)
    shared: _Shared | None = None
    place: int = 0

    def errors(self) -> dict[str, float]:
        """This run's :func:`model_errors`, while the layouts it trained on are kept."""
        return self.shared.errors()[self.place]

    def release(self) -> None:
        """Delete the run's intermediate folder once the factors, also those of runs trained with it, are no longer needed."""
        if self.shared is not None:
            self.shared.release()
            self.shared = None


class HalsTrainer:
    """Runs HALS rounds over prepared cells.

    Every half-step scans the cells once. Intermediate tables go to ``scratch``; with ``snapshot_dir`` every
    round's factors and state are saved there instead, and a new run with
    the same folder continues from the last completely saved round.
    """

    def __init__(
        self,
        spark: SparkSession,
        layouts: CellLayouts,
        rank: int,
        inner_iters: int,
        scratch: Scratch,
        snapshot_dir: str | None = None,
        limit: int | None = None,
        identity: dict | None = None,
        models: int = 1,
    ):
        if rank < 1:
            raise ValueError(f"rank must be at least 1, got {rank}")
        if inner_iters < 1:
            raise ValueError(f"inner sweeps must be at least 1, got {inner_iters}")
        self.spark = spark
        self.layouts = layouts
        self.width = rank * models
        self.models = models
        self.inner = inner_iters
        self.scratch = scratch
        self.snapshot_dir = snapshot_dir.rstrip("/") if snapshot_dir else None
        self.limit = factor_broadcast_limit(spark) if limit is None else limit
        self.tiles = layouts.tiles() if self.limit >= 0 else None
        self.identity = identity or {}
        self.start_gradient: float | None = None
        self._made_rounds: list[int] = []
        self._step = 0

    # ---- storage -------------------------------------------------------------------------

    def _location(self, side: str, round_no: int) -> str:
        self._step += 1
        if self.snapshot_dir:
            return f"{self.snapshot_dir}/round-{round_no:05d}/{side}"
        return self.scratch.path(f"{side}-{self._step:05d}")

    def _store(self, df: DataFrame, side: str, round_no: int) -> SideState:
        """Write a factor table with its partial sums and total them."""
        path = self._location(side, round_no)
        df.write.mode("overwrite").parquet(path)
        if not self.snapshot_dir:
            self.scratch._made.append(path)
        return self._state(self.spark.read.schema(df.schema).parquet(path), side, path)

    def _state(self, table: DataFrame, side: str, path: str) -> SideState:
        unpack = None if self.tiles is None else lambda blocks, scale: self.tiles.unpack(blocks, side, scale)
        if unpack is None:
            sums = total_sums(table, self.width)
        else:  # one short row for each block, of which there are few
            rows = table.select("sums").collect()
            sums = FactorSums.of(np.sum([r["sums"] for r in rows], axis=0) if rows else [], self.width)
        return SideState(table, path, np.ones(self.width), sums, unpack, self.models)

    def _form(self, rows: DataFrame, side: str) -> DataFrame:
        """Factor rows in the form that half-steps take."""
        return with_sums(rows, self.width) if self.tiles is None else self.tiles.pack(rows, side, self.width)

    def _drop(self, state: SideState | None) -> None:
        if state is not None and not self.snapshot_dir:
            self.scratch.remove(state.path)

    def _commit(self, round_no: int, w: SideState, h: SideState) -> None:
        if not self.snapshot_dir:
            return
        sides = {name: {"path": side.path, "scale": side.scale.tolist()} for name, side in ((USER, w), (ITEM, h))}
        state = {"round": round_no, "identity": self.identity, "start_gradient": self.start_gradient, **sides}
        write_text_whole(self.spark, f"{self.snapshot_dir}/round-{round_no:05d}/_state.json", json.dumps(state))
        self._made_rounds.append(round_no)
        # older rounds this run saved are superseded; earlier runs' files are left alone
        for old in self._made_rounds[:-1]:
            if old != round_no:
                p = f"{self.snapshot_dir}/round-{old:05d}"
                hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)
                hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        self._made_rounds = [round_no]

    def last_snapshot(self, max_iter: int) -> tuple[int, SideState, SideState] | None:
        """The last completely saved round in ``snapshot_dir``, if any.

        Fails if another run saved it, or if it is beyond ``max_iter``.
        """
        if not self.snapshot_dir:
            return None
        rounds = sorted(
            int(name.split("-")[1])
            for name in list_names(self.spark, self.snapshot_dir)
            if name.startswith("round-") and path_exists(self.spark, f"{self.snapshot_dir}/{name}/_state.json")
        )
        if not rounds:
            return None
        r = rounds[-1]
        state = json.loads(read_text(self.spark, f"{self.snapshot_dir}/round-{r:05d}/_state.json"))
        other = [k for k in {**self.identity, **state["identity"]} if state["identity"].get(k) != self.identity.get(k)]
        if other:
            raise ValueError(f"the snapshot in {self.snapshot_dir} is of another run: {', '.join(sorted(other))} differ")
        if r > max_iter:
            raise ValueError(f"the snapshot in {self.snapshot_dir} has {r} rounds, more than {max_iter}")
        self.start_gradient = state["start_gradient"]

        def side(name: str) -> SideState:
            table, scale = self.spark.read.parquet(state[name]["path"]), np.array(state[name]["scale"])
            if "ids" in table.columns:
                rows = self.layouts.tiles().unpack(table, name, scale)
            else:
                rows = table.select("id", F.expr(scale_sql("features", scale.tolist())).alias("features"))
            # Dealt out anew, as the session that saved them may have had other blocks.
            path = self.scratch.path(f"{name}-saved")
            return self._state(self.scratch.materialize(self._form(rows, name), f"{name}-saved"), name, path)

        return r, side(USER), side(ITEM)

    # ---- steps ---------------------------------------------------------------------------

    def materialize_start(self, w0: DataFrame, h0: DataFrame, round_no: int) -> tuple[SideState, SideState]:
        """Write the starting factors of both sides."""
        w, h = (self._store(self._form(df, side), side, round_no) for side, df in ((USER, w0), (ITEM, h0)))
        self._commit(round_no, w, h)
        return w, h

    def _half_step(self, x: SideState, fixed: SideState, by: str, other: str, round_no: int) -> SideState:
        if self.tiles is not None:
            out = self.tiles.half_step(by, x.table, fixed.table, fixed.logical_gram(), self.inner, x.scale, fixed.scale, self.models)
            return self._store(out, by, round_no)
        cells, rows = self.layouts.for_half_step(fixed.table.select("id", "features"), by, other, fixed.n_bytes(), x.n_bytes(), self.limit)
        out = half_step(
            cells, x.table, rows, fixed.logical_gram(), by, other, self.inner,
            fixed_bytes=fixed.n_bytes(), limit=self.limit, x_scale=x.scale, fixed_scale=fixed.scale,
        )
        return self._store(out, by, round_no)

    def user_gradient(self, w: SideState, h: SideState) -> float:
        """The projected gradient norm of the user side."""
        if self.tiles is None:
            return projected_gradient_norm(self.layouts.cells, w.factors(), h.factors(), by=USER, other=ITEM, rank=self.width).first()["value"]
        # A half-step without sweeps: it leaves the factors as they are and adds their gradient up.
        still = self.tiles.half_step(USER, w.table, h.table, h.logical_gram(), 0, w.scale, h.scale, self.models)
        return math.sqrt(sum(FactorSums.of(r["sums"], self.width).grad_before for r in still.select("sums").collect()))

    def run(
        self,
        w: SideState,
        h: SideState,
        start_round: int,
        max_iter: int,
        on_round: Callable[[int, SideState, SideState], None] | None = None,
        stop_ratio: float | None = None,
        start_gradient: float | None = None,
    ) -> tuple[SideState, SideState, int, list[dict]]:
        """Run rounds ``start_round + 1 .. max_iter``; returns the final states and round count.

        With ``stop_ratio`` training stops after the
        first round whose projected gradient norm ``sqrt(pW² + pH²)`` is at
        most ``stop_ratio`` times the norm at the start.
        """
        history: list[dict] = []
        p_start = self.start_gradient  # that of the first start, where a run goes on
        w_grad_sq = start_gradient**2 if start_gradient is not None else None
        r = start_round
        while r < max_iter:
            r += 1
            # item half-step: H from W
            new_h = self._half_step(h, w, by=ITEM, other=USER, round_no=r)
            if w_grad_sq is not None:
                p_prev = math.sqrt(w_grad_sq + new_h.sums.grad_before)
                history.append({"round": r - 1, "gradient": p_prev})
                if p_start is None:
                    p_start = self.start_gradient = p_prev
                elif stop_ratio is not None and p_prev <= stop_ratio * p_start:
                    # converged at the end of the previous round: keep that state
                    self._drop(new_h)
                    return w, h, r - 1, history
            self._drop(h)
            s = np.array(safe_scale(new_h.sums.colsum))
            h = new_h.rescaled(1.0 / s)
            w = w.rescaled(s)
            # user half-step: W from H
            new_w = self._half_step(w, h, by=USER, other=ITEM, round_no=r)
            self._drop(w)
            s2 = np.array(safe_scale(new_w.sums.colsum))
            w = new_w.rescaled(1.0 / s2)
            h = h.rescaled(s2)
            if w_grad_sq is not None:
                # the user gradient after the sweeps, carried through the rescaling
                w_grad_sq = float(np.sum(new_w.sums.grad_after * s2 * s2))
            self._commit(r, w, h)
            if on_round is not None:
                on_round(r, w, h)
        return w, h, r, history


def run_identity(cells: DataFrame, rank: int, inner_iters: int, seed: int, start: tuple[DataFrame, DataFrame] | None, start_round: int) -> dict:
    """What a saved round must have in common with the run that goes on from it.

    Cells and starting factors count by an order-free hash, ratings to six
    digits, as sums of repeated ratings may differ in their last bits.
    """

    def digest(df: DataFrame, *columns: Column) -> str:
        row = df.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("h")).first()
        return f"{row['n']}-{row['h']}"

    seen = {"rank": rank, "inner_iters": inner_iters, "seed": seed, "start_round": start_round}
    seen["cells"] = digest(cells, F.col("user"), F.col("item"), F.round("rating", 6))
    if start is not None:
        seen["start"] = " ".join(digest(side, F.col("id"), F.col("features")) for side in start)
    return seen


def start_tables(
    users: DataFrame,
    items: DataFrame,
    rank: int,
    seeds: Sequence[int] = (0,),
    start: tuple[DataFrame, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Starting factors for exactly the given distinct ids: random ones for each seed, or taken from a saved pair."""
    if start is None:
        return init_factors(users, USER, rank, *seeds), init_factors(items, ITEM, rank, *seeds)
    return start_from(users, start[0], rank), start_from(items, start[1], rank)


def train_hals(
    spark: SparkSession,
    cells: DataFrame | CellLayouts,
    rank: int = 10,
    max_iter: int = 10,
    inner_iters: int = 10,
    seed: int = 0,
    start: tuple[DataFrame, DataFrame] | None = None,
    start_round: int = 0,
    snapshot_dir: str | None = None,
    on_round: Callable[[int, SideState, SideState], None] | None = None,
    stop_ratio: float | None = None,
    scratch_root: str | None = None,
    limit: int | None = None,
    together: Together | None = None,
) -> TrainResult:
    """Train HALS on prepared cells and return the user and item factor tables.

    ``cells`` holds ``(user, item, rating)`` with repeated pairs already
    summed (see :func:`nnfactor.operators.ratings.prepare_cells`); persist it
    first. Runs that share one matrix may share its :class:`CellLayouts`. Without ``start`` the factors start at ``max(0, z)`` from hashed
    normal draws keyed by ``seed``. ``start_round`` numbers the rounds a
    saved start already has behind it, so ``max_iter - start_round`` rounds
    run. With ``snapshot_dir`` each round is saved and a repeated call
    resumes from the last complete round; a snapshot of another input, start,
    seed, rank or number of sweeps is refused. ``on_round(r, W, H)`` sees the
    state of both sides after each round; ``stop_ratio`` stops at the first round whose
    projected gradient norm fell to that fraction of the start's. With ``together`` the run trains in the same Spark jobs
    as the others of its group, which share its layouts and all parameters but the seed.
    """
    if max_iter < 0:
        raise ValueError(f"maxIter must be non-negative, got {max_iter}")

    def train(seeds: Sequence[int]) -> list[TrainResult]:
        return _train(spark, cells, rank, max_iter, inner_iters, seeds, start, start_round, snapshot_dir, on_round, stop_ratio, scratch_root, limit)

    return together.train(seed, train) if together is not None else train([seed])[0]


def _train(
    spark: SparkSession,
    cells: DataFrame | CellLayouts,
    rank: int,
    max_iter: int,
    inner_iters: int,
    seeds: Sequence[int],
    start: tuple[DataFrame, DataFrame] | None,
    start_round: int,
    snapshot_dir: str | None,
    on_round: Callable[[int, SideState, SideState], None] | None,
    stop_ratio: float | None,
    scratch_root: str | None,
    limit: int | None,
) -> list[TrainResult]:
    """One result for each seed; starts, snapshots and ``stop_ratio`` are for a single one."""
    if len(seeds) > 1 and (start is not None or snapshot_dir or stop_ratio is not None):
        raise ValueError("runs that train together start at random and neither save rounds nor stop early")
    scratch = Scratch(spark, "hals", scratch_root)
    layouts = cells if isinstance(cells, CellLayouts) else CellLayouts(cells)
    trainer = HalsTrainer(
        spark, layouts, rank, inner_iters, scratch, snapshot_dir=snapshot_dir, limit=limit,
        identity=run_identity(layouts.cells, rank, inner_iters, seeds[0], start, start_round) if snapshot_dir else None, models=len(seeds),
    )
    try:
        resumed = trainer.last_snapshot(max_iter)
        if resumed is not None:
            r0, w, h = resumed
        else:
            if trainer.tiles is not None:
                ids = [trainer.tiles.ids[side] for side in (USER, ITEM)]
            else:
                ids = [layouts.cells.select(F.col(side).alias("id")).distinct() for side in (USER, ITEM)]
            w0, h0 = start_tables(*ids, rank, seeds, start)
            w, h = trainer.materialize_start(w0, h0, start_round)
            r0 = start_round
        start_gradient = None
        if stop_ratio is not None:
            start_gradient = trainer.user_gradient(w, h)
        if on_round is not None:
            on_round(r0, w, h)
        w, h, rounds, history = trainer.run(w, h, r0, max_iter, on_round=on_round, stop_ratio=stop_ratio, start_gradient=start_gradient)
    finally:
        if layouts is not cells:
            layouts.release()
    shared = _Shared(scratch, lambda: model_errors(layouts, w, h), len(seeds))

    def factors(side: SideState, model: int) -> DataFrame:
        rows = side.factors()
        return rows if len(seeds) == 1 else rows.select("id", F.slice("features", model * rank + 1, rank).alias("features"))

    return [TrainResult(factors(w, m), factors(h, m), rounds, w.n_bytes() // len(seeds), h.n_bytes() // len(seeds), history, shared, m) for m in range(len(seeds))]
