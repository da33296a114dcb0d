"""The command line lists every job and runs one with typed parameters."""

import os

from retail_spark import cli


def test_lists_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("order_report", "admit_checkouts", "cart_stream", "top_products_monthly"):
        assert name in out


def test_runs_a_job_with_parameters(spark, sf0001, scratch):
    target = os.path.join(scratch, "report")
    assert cli.main(["run", "top_products_monthly", sf0001, "--out", target, "--param", "k=3"]) == 0
    ranks = [r["rank"] for r in spark.read.parquet(target).collect()]
    assert ranks and max(ranks) <= 3
