"""The command line lists jobs and writes a job's result as Parquet."""

import os
import tempfile

from fleetpulse.__main__ import main
from fleetpulse.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(f"{name}:" in out for name in JOBS)


def test_unknown_job_is_rejected():
    assert main(["no_such_job", "a", "b"]) == 2
