"""Tests that the CLI dispatches jobs and reports their failures."""

from pathlib import Path

import pytest
from tillwatch.cli import main


@pytest.fixture
def run(workspace):
    return lambda *args: main(
        [*args, "--data", workspace.data_dir, "--output", workspace.output_dir]
    )


def test_generated_payments_pass_validation(run, workspace):
    assert run("generate", "--rows", "3000") == 0
    assert (
        run(
            "validate",
            "--payments",
            workspace.location("synthetic"),
            "--run-time",
            "2026-03-12T06:00",
        )
        == 0
    )
    report = workspace.table("validation_reports").read().first()
    assert (report.n_rows, report.is_valid, report.run_ts) == (
        3000,
        True,
        workspace.run_time,
    )


def test_score_uses_promoted_version(run, workspace):
    assert run("set-stage", "8", "Production") == run("score") == 0
    assert {
        row.model_version for row in workspace.table("scores").read().collect()
    } == {8}


def test_stream_runs_to_completion_and_writes_checkpoint(run, workspace):
    assert run("stream", "forms") == 0
    assert Path(workspace.location("checkpoints/forms")).is_dir()


def test_named_query_writes_result_table(run, workspace):
    assert run("query", "class_summary") == 0
    assert workspace.table("queries/class_summary").read().count() == 4


def test_missing_input_returns_nonzero_exit_code(run, workspace):
    assert run("explore", "--payments", workspace.location("absent.csv")) == 1
