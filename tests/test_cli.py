"""The command line on a small made-up ratings file."""

from __future__ import annotations

import pytest

from nnfactor.__main__ import main


def test_convert_then_sweep(spark, tmp_path, capsys):
    src = tmp_path / "r.csv"
    src.write_text("userId,movieId,rating\n1,10,4.0\n1,11,3.5\n2,10,5.0\n2,12,1.0\n3,11,2.0\n")
    target = tmp_path / "prepared"
    assert main(["convert", str(src), str(target), "2", "--header"]) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(str(target)).collect())[0] == (1, 10, 4.0)
    with pytest.raises(FileExistsError):
        main(["convert", str(src), str(target), "2", "--header"])
    assert main(["sweep", str(target), "ALS", "2", "2", "1", "3", "1", "1"]) == 0
    lines = [line for line in capsys.readouterr().out.splitlines() if line.count(",") == 3]
    assert [line.split(",")[:2] for line in lines] == [["1", "1"], ["1", "2"]]
    with pytest.raises(ValueError, match="unknown algorithm"):
        main(["sweep", str(target), "NMF", "2", "2", "1", "2", "1", "1"])
    with pytest.raises(ValueError, match="at least 1"):
        main(["sweep", str(target), "HALS", "2", "2", "1", "2", "1", "0"])
