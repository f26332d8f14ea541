"""The command line runs a job by name and prints it."""

import os

from petrostar.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "totalsales" in out and "top3countries" in out and "averagesales" in out
    assert out == job_names()


def test_prints_a_report(spark, data_root, capsys):
    assert main(["top3countries", os.path.join(data_root, "sf0.001")]) == 0
    out = capsys.readouterr().out
    assert "side" in out and "top" in out and "bottom" in out
