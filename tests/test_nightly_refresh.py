"""The nightly refresh on first, changed and interrupted runs."""

import shutil

import pytest

from fleetpulse.plans import dashboard


def rows(result):
    return {r.folder: r.rows for r in result.collect()}


def test_folders_of_others_are_left_alone(spark, odd, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        dashboard.nightly_refresh(spark, odd, str(tmp_path))
    assert [p.name for p in tmp_path.iterdir()] == ["notes.txt"]
