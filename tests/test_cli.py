"""The command-line entry lists every job and runs one."""

from barflow import __main__ as cli
from barflow import jobs


def test_every_job_is_listed(capsys):
    assert cli.main(["--list"]) == 0
    listed = set(capsys.readouterr().out.split())
    assert listed == {name[: -len("_job")] for name in dir(jobs) if name.endswith("_job")}
    assert {"bronze_to_silver", "stream_features", "gap_report"} <= listed


def test_a_job_runs_and_prints(spark, sf001, capsys):
    assert cli.main(["hourly_close_report", sf001, "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "avg_close" in out and "hour" in out
