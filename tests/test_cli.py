"""The command-line runner and the job registry."""

import os

from support import data_dir

from savings_engine import __main__ as cli


def test_runs_a_job_to_parquet(spark, scratch_dir, capsys):
    cli.main(["--list"])
    assert "clearance_feed" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "clearance")
    cli.main([
        "clearance_feed", "--tables", data_dir("sf0.001"), "--output", out,
        "--day", "2026-03-15", "--master", "local[2]",
    ])
    assert spark.read.parquet(out).count() > 0


def test_runs_a_job_to_json(spark, scratch_dir):
    out = os.path.join(scratch_dir, "offers")
    cli.main([
        "offer_summary", "--tables", data_dir("sf0.001"), "--output", out, "--format", "json",
        "--as-of", "2026-03-15 12:00:00",
    ])
    assert spark.read.json(out).count() > 0
