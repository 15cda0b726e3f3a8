"""Tests for running a playbook from Python and the CLI. Tokens and personal details are synthetic test data."""

import json
import re
from pathlib import Path

import pytest

from playlake import cli
from playlake.plans import jobs, queries
from playlake.plans.store import Store
from tests.support import plain
from tests.support.compare import assert_same_rows

TOKEN = "test-token"
ANALYSIS_FOLDER = "club/analysis-a1"


def job(step: int, source: int, next_steps: list[int], title: str, **settings) -> dict:
    return {
        "id": 100 + step,
        "step": step,
        "from": source,
        "next": next_steps,
        "title": title,
        **settings,
    }


def playbook(*job_specs: dict, **overrides) -> dict:
    ids = {"database-id": "Club", "analysis-id": "A1"}
    return {
        "token": TOKEN,
        **ids,
        "jobs": list(job_specs),
        "metadata": {"owner": "ann", "year": 2024},
        **overrides,
    }


LOAD_JOB = job(1, 0, [2], "data-load")
CLEANING_JOB = job(2, 1, [3], "cleaning") | {"max-shrink": False}
REGRESSION_JOB = job(
    3,
    2,
    [4],
    "regression",
    algorithm=False,
    column="AMOUNT",
    options={"features": ["age"]},
)
VISUALIZE_JOB = job(4, 3, [0], "visualize")


@pytest.fixture
def store(spark, tmp_path):
    raw_dir = tmp_path / "data" / ANALYSIS_FOLDER / "raw"
    raw_dir.mkdir(parents=True)
    (raw_dir / "one.txt").write_text("ann 20 210\nbob 30 310\nbob 30 310\nbroken")
    (raw_dir / "two.csv").write_text("Amount,Age,Name\n410,40,cy\n,50,di\n")
    return Store(spark, str(tmp_path))


def _records(store: Store) -> list:
    return store.records.read_analysis("club", "a1").orderBy("inserted_at").collect()


def _get_step_statuses(result) -> dict[int, str]:
    return {step: outcome.status for step, outcome in result.steps.items()}


def test_step_never_overwrites_its_input_or_an_upload(store):
    with pytest.raises(ValueError, match="own input"):
        jobs.cleaning_step(
            store, f"{ANALYSIS_FOLDER}/cleaned-2", f"{ANALYSIS_FOLDER}/cleaned-2"
        )
    with pytest.raises(ValueError, match="writes a folder named loaded-"):
        jobs.load_step(store, f"{ANALYSIS_FOLDER}/raw", f"{ANALYSIS_FOLDER}/raw")
    with pytest.raises(ValueError, match="not of the form"):
        jobs.cleaning_step(store, f"{ANALYSIS_FOLDER}/raw", "club")


def test_cleaning_step_overwrites_its_output_and_logs_each_run(spark, lake, tmp_path):
    for _ in range(2):
        cleaned_df = queries.cleaning_job(spark, lake.path, str(tmp_path))
    assert_same_rows(cleaned_df, plain.clean(lake.rows("lab_samples"), "0.56"))
    records = Store(spark, str(tmp_path)).records.read().collect()
    assert [(record.directory_kind, record.row_count) for record in records] == [
        ("cleaned-data", cleaned_df.count())
    ] * 2


class TestCommandLine:
    def test_playbook_token_must_match_env_var(
        self, store, tmp_path, monkeypatch, capsys
    ):
        playbook_path = tmp_path / "playbook.json"
        playbook_path.write_text(json.dumps(playbook(LOAD_JOB)))
        command = ["run", str(playbook_path), "--store", store.root]
        monkeypatch.setenv(cli.TOKEN_ENV_VAR, "other")
        assert cli.main(command) == 1 and "wrong_token" in capsys.readouterr().err
        monkeypatch.setenv(cli.TOKEN_ENV_VAR, TOKEN)
        assert cli.main(command) == 0
        assert capsys.readouterr().out.split() == [
            "1",
            "data-load",
            "done",
            f"{ANALYSIS_FOLDER}/loaded-1",
        ]

    def test_steps_can_run_individually(self, store, capsys):
        commands = [
            ["data-load", f"{ANALYSIS_FOLDER}/raw", f"{ANALYSIS_FOLDER}/loaded-1"],
            [
                "cleaning",
                f"{ANALYSIS_FOLDER}/loaded-1",
                f"{ANALYSIS_FOLDER}/cleaned-2",
                "--max-shrink",
                "0.2",
            ],
            [
                "regression",
                f"{ANALYSIS_FOLDER}/cleaned-2",
                f"{ANALYSIS_FOLDER}/regressed-3",
                "--column",
                "amount",
            ],
            [
                "visualize",
                f"{ANALYSIS_FOLDER}/regressed-3",
                "--kind",
                "regression",
                "--column",
                "amount",
            ],
        ]
        assert [
            cli.main([*command, "--store", store.root]) for command in commands
        ] == [0] * 4
        assert (
            store.read(f"{ANALYSIS_FOLDER}/regressed-3").count() == 4
            and "rmse" in capsys.readouterr().out
        )

    def test_job_writes_its_result(self, spark, awkward_lake, tmp_path, capsys):
        assert (
            cli.main(["jobs"]) == 0
            and "flatten_playbook_jobs" in capsys.readouterr().out
        )
        assert (
            cli.main(
                [
                    "job",
                    "flatten_playbook_jobs",
                    "--tables",
                    awkward_lake.path,
                    "--output",
                    str(tmp_path),
                ]
            )
            == 0
        )
        assert (
            spark.read.parquet(f"{tmp_path}/result").count()
            == spark.read.parquet(f"{tmp_path}/jobs").count()
            > 0
        )
