"""The command-line build of a whole lake."""

from __future__ import annotations

import os
import subprocess
import sys

from conftest import data_dir


def test_command_builds_a_lake(tmp_path):
    lake = tmp_path / "lake"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run(
        [sys.executable, "-m", "tallylake", "--feeds", data_dir("sf0.001"), "--lake", str(lake), "--database", "cli_lake"],
        capture_output=True, text=True, env=env, timeout=900, check=True,
    ).stdout
    counts = dict(line.split("\t") for line in out.strip().splitlines() if "\t" in line)
    assert int(counts["transactions"]) == int(counts["fact_transactions"]) > 0
    assert (lake / "transformed" / "transactions").is_dir()
