"""End-to-end CLI tests, from a synthetic CSV file to a report."""

import pytest

from shiftsignal.cli import main
from tests.builders import values


def test_loads_csv_and_writes_report(spark, tmp_path, capsys):
    csv_path = tmp_path / "punches.csv"
    csv_path.write_text("x,e1,06.01.2025,9:45 AM,,,,,a\nx,e1,06.01.2025,19:00,,,,,b\n")
    base_args = ["--warehouse", str(tmp_path / "warehouse")]

    main([*base_args, "seed"])
    main([*base_args, "configure", "--client", "acme", "workload_w_late=0.1"])
    load_args = [
        "load",
        "acme",
        "--generation",
        "v1",
        "--csv",
        str(csv_path),
        "--no-header",
    ]
    main([*base_args, *load_args, "--set", "workload_w_long=0.45"])
    assert "2025-01-06" in capsys.readouterr().out
    main(
        [*base_args, "--output", str(tmp_path / "report"), "report", "burnout", "acme"]
    )

    report = spark.read.parquet(str(tmp_path / "report"))
    assert values(report, "risk_score", "intervention_short") == [
        (55, "Workload Rebalancing")
    ]


def test_lists_and_runs_queries(spark, odd_dir, capsys):
    main(["queries"])
    assert "analysis_windows: Each client's" in capsys.readouterr().out
    main(["--tables", odd_dir, "query", "analysis_windows"])
    assert "baseline_start" in capsys.readouterr().out


def test_publishes_and_lists_dashboard_and_absences(spark, odd_dir, tmp_path, capsys):
    base_args = ["--tables", odd_dir, "--warehouse", str(tmp_path / "warehouse")]
    main([*base_args, "publish-dashboard"])
    main([*base_args, "dashboard", "--client-id", "odd", "--model", "fraud"])
    output = capsys.readouterr().out
    assert "|fraud" in output and "|flight" not in output
    main([*base_args, "absences"])
    assert "recall" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["seed"], ["--warehouse", "w", "configure", "no-value"]]
)
def test_incomplete_commands_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exit_info:
        main(arguments)
    assert exit_info.value.code == 2
