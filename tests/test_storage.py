"""Scratch folders delete only what they wrote themselves."""

from __future__ import annotations

import os

from nnfactor.storage import Scratch, checkpoint_root, path_exists


def test_scratch_removes_only_its_own_tables(spark, tmp_path):
    keep = tmp_path / "keep"
    keep.mkdir()
    (keep / "data.txt").write_text("not ours")
    run = Scratch(spark, "test", root=str(tmp_path))
    t = run.materialize(spark.range(3), "t")
    assert t.count() == 3
    run.remove(str(keep))
    assert (keep / "data.txt").exists()
    run.remove(run.path("t"))
    assert not path_exists(spark, run.path("t"))
    run.materialize(spark.range(2), "u")
    run.close()
    assert not os.path.exists(run.root) and keep.exists()


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
