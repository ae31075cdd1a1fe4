"""Training over tiles: the same factors and errors as cell by cell, and what its half-steps move."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nnfactor.operators import tiles
from nnfactor.operators.layouts import CellLayouts
from nnfactor.operators.metrics import error_sums, projected_gradient_norm
from nnfactor.operators.ratings import prepare_cells
from nnfactor.plans import training
from nnfactor.plans.training import HalsTrainer, train_hals


@pytest.fixture()
def cells(spark, monkeypatch):
    """Made-up ratings in several blocks a side; user 0 rated everything and some ratings are repeated."""
    monkeypatch.setattr(tiles, "_LEAST", 100)
    monkeypatch.setattr(tiles, "_TILE", 100)
    rng = np.random.default_rng(4)
    rows = [(u, f"item {i}", float(rng.integers(1, 6))) for u in range(60) for i in range(40) if u == 0 or rng.random() < 0.3]
    return prepare_cells(spark.createDataFrame(rows + rows[:50], "user long, item string, rating double")).cache()


def test_tiles_give_the_factors_and_errors_of_single_cells(spark, cells):
    layouts = CellLayouts(cells, partitions=3)
    got = train_hals(spark, layouts, rank=3, max_iter=3, inner_iters=2, seed=5)
    want = train_hals(spark, cells, rank=3, max_iter=3, inner_iters=2, seed=5, limit=-1)
    assert layouts.tiles().n_rows == 3 and layouts.tiles().n_cols > 1
    for a, b in ((got.user_factors, want.user_factors), (got.item_factors, want.item_factors)):
        x, y = ({r["id"]: r["features"] for r in df.collect()} for df in (a, b))
        assert x.keys() == y.keys() and all(np.allclose(x[k], y[k], rtol=1e-9, atol=1e-12) for k in x)
    sums = error_sums(cells, want.user_factors, want.item_factors).first().asDict()
    assert layouts.error_sums(got.user_factors, got.item_factors, 3) == pytest.approx(sums)
    with pytest.raises(ValueError, match="without a factor row"):
        layouts.error_sums(got.user_factors.where("id > 0"), got.item_factors, 3)
    layouts.release()


def test_half_steps_neither_broadcast_factors_nor_move_tiles(spark, cells, monkeypatch):
    plans, stored = [], HalsTrainer._store

    def store(self, df, side, round_no):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(self, df, side, round_no)

    monkeypatch.setattr(HalsTrainer, "_store", store)
    train_hals(spark, cells, rank=3, max_iter=1, inner_iters=1, seed=5)
    assert len(plans) == 4
    for plan in plans[2:]:
        lines = plan.splitlines()
        scan = next(n for n, line in enumerate(lines) if "InMemoryTableScan" in line)
        join = max(n for n, line in enumerate(lines[:scan]) if "SortMergeJoin" in line)
        assert "Broadcast" not in plan
        assert not any("Exchange" in line or "Sort " in line for line in lines[join:scan]), plan


def test_user_blocks_follow_the_cores_and_not_the_size_of_the_matrix():
    # Each block takes all item factors, so what training moves would grow with cells times items.
    assert [tiles.user_blocks(n, None, 12) for n in (30_000_000, 180_000_000, 700_000_000)] == [12, 12, 12]
    assert tiles.user_blocks(9_000_000, 4, 8) == 8  # no core stays idle
    assert tiles.user_blocks(300_000, 4, 8) == 3 and tiles.user_blocks(0, None, 8) == 1


def test_the_gradient_at_the_start_comes_from_tiles(spark, cells, monkeypatch):
    start = [cells.select(F.col(side).alias("id")).distinct().select("id", F.array(F.lit(0.5), F.length(F.col("id").cast("string")) * 0.1).alias("features")) for side in ("user", "item")]
    want = projected_gradient_norm(cells, *start, by="user", other="item", rank=2).first()["value"]
    seen, run = [], HalsTrainer.run

    def watched(self, *args, **kwargs):
        seen.append(kwargs["start_gradient"])
        return run(self, *args, **kwargs)

    monkeypatch.setattr(HalsTrainer, "run", watched)
    monkeypatch.setattr(training, "projected_gradient_norm", None)  # it would shuffle every cell
    train_hals(spark, cells, rank=2, max_iter=1, inner_iters=1, start=tuple(start), stop_ratio=0.5)
    assert seen == [pytest.approx(want)]
