"""Tests for the command-line interface."""

import pytest

from hearthline import cli
from tests.support import ago, collect_dicts


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"hearthline {name}" in capsys.readouterr().out


def test_passes_options_to_job(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "monitor_drift",
            tiny_dir,
            "--as-of",
            "2024-01-30T01:00+01:00",
            "--save-to",
            output_path,
        ]
    )
    assert collect_dicts(spark.read.parquet(output_path))[0]["as_of"] == ago(days=1)
