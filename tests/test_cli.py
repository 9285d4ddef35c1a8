"""The command-line report: argument checks and one run."""

from __future__ import annotations

import os

import pytest
from helpers import scale_folder

from roadlens.__main__ import main, parse_args
from roadlens.plans.reports import ReportConfigError


def test_parse_defaults():
    args = parse_args(["3", "--input", "/in", "--output", "/out"])
    assert (args.choice, args.input_format, args.output_format, args.restart) == ("3", "parquet", "csv", False)


def test_bad_choice_fails_before_any_work():
    with pytest.raises(ReportConfigError):
        main(["11", "--input", "/nonexistent", "--output", "/nonexistent-out"])


def test_one_analysis_written(spark, scratch, capsys):
    out = os.path.join(scratch, "reports")
    main(["8", "--input", scale_folder("sf0.001"), "--output", out])
    assert sorted(os.listdir(out)) == ["_report_state", "top_alcohol_zip_codes"]
    assert "top_alcohol_zip_codes" in capsys.readouterr().out
    main(["8", "--input", scale_folder("sf0.001"), "--output", out, "--restart"])
    assert "top_alcohol_zip_codes" in capsys.readouterr().out
