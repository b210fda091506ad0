"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from policyframe import cli
from policyframe.catalog import JOBS
from tests.comparing import sql_rows


@pytest.fixture(autouse=True)
def default_output_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "DEFAULT_OUTPUT_DIR", str(tmp_path / "output"))


def test_list_job_and_run_commands(spark, tiny_dir, tmp_path, monkeypatch, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    cli.main(
        [
            "job",
            "status_pivot_export",
            tiny_dir,
            "--output-dir",
            str(tmp_path),
            "--rows",
            "2",
        ]
    )
    assert sorted(
        path.name for path in (tmp_path / "status_pivot_export").iterdir()
    ) == ["pivot", "result"]

    monkeypatch.setenv("RUN_ALL_SEQUENCE", "0")
    monkeypatch.setenv("RUN_MULTIPLE_JOIN_ONLY", "1")
    cli.main(["run", tiny_dir, "--summary"])
    titles = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("==")
    ]
    assert titles == [
        "== status_pivot_export ==",
        "== joins: rates_handlers_join ==",
        "== summary ==",
    ]


def test_sql_command_exposes_claims_with_net_claim_column(spark, tiny_dir, capsys):
    cli.main(["sql", "SELECT sum(net_claim) FROM claims", tiny_dir])
    [(expected,)] = sql_rows(
        tiny_dir, "SELECT sum(claim_amount - recovery_amount) FROM claims"
    )
    assert capsys.readouterr().out.split()[-1] == str(expected)


def test_options_are_parsed_to_job_parameter_types(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "job",
            "large_loss_layers",
            tiny_dir,
            "--set",
            "attachment_points=900,50",
            "--output-dir",
            str(tmp_path),
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "large_loss_layers" / "result"))
    assert {row.layer_from for row in result_df.collect()} == {0, 50, 900}


def test_options_are_listed_with_their_defaults(capsys):
    cli.main(["list", "--options"])
    assert {"seed=0", "allowed_statuses=Approved,Pending,Rejected"} <= set(
        capsys.readouterr().out.split()
    )


@pytest.mark.parametrize(
    ("assignment", "complaint"),
    [("sede=1", r"it has \['size', 'seed'\]"), ("seed=x", "'x'")],
)
def test_invalid_option_exits_before_job_runs(assignment, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["job", "audit_sample_by_type", "no such folder", "--set", assignment])


def test_export_persists_in_default_output_dir(spark, tiny_dir, tmp_path, monkeypatch):
    for name, value in {
        "RUN_ALL_SEQUENCE": "0",
        "RUN_MULTIPLE_JOIN_ONLY": "1",
        "EXPORT_OUTPUTS": "1",
    }.items():
        monkeypatch.setenv(name, value)
    cli.main(["run", tiny_dir])
    assert (tmp_path / "output" / "joined" / "_SUCCESS").exists()


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
