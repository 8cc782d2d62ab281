"""The command-line runner lists jobs and writes a job's result."""

import os

from covisit.__main__ import main
from covisit.jobs import available_jobs


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert sorted(listed) == sorted(available_jobs())


def test_runs_a_job(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_similar_pairs", os.path.join(data_root, "sf0.001"), out]) == 0
    assert [r["rank"] for r in spark.read.parquet(out).orderBy("rank").collect()] == list(range(1, 11))
