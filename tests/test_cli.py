"""End-to-end CLI tests, from the initial refresh to querying."""

import json

import pytest

from tests.support import sample_dataset_path
from wattledger.cli import API_KEY_VARIABLE, main


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str):
        exit_code = main(command.split())
        return exit_code, json.loads(capsys.readouterr().out or "null")

    return run_command


def test_refresh_then_query(run, awkward_dir, tmp_path):
    assert run(f"query --warehouse {tmp_path}") == (1, None)

    input_args = f"--feeds {awkward_dir}/feeds.parquet --recorded {awkward_dir}/feed_pages.parquet"
    exit_code, report = run(
        f"refresh --warehouse {tmp_path} {input_args} --pull 1 --mode full"
    )
    assert exit_code == 1 and set(report["feeds"]) == {
        "success",
        "load_failed",
        "model_failed",
    }

    exit_code, page = run(
        f"query --warehouse {tmp_path} --view facility --search RIDGE --page-size 3"
    )
    assert exit_code == 0 and len(page["items"]) == 3
    assert all("ridge" in item["facility_name"] for item in page["items"])


def test_stream_then_build(run, awkward_dir, tmp_path):
    assert run(
        f"stream upsert --warehouse {tmp_path} --landing {awkward_dir}/landed_rows.parquet"
    ) == (0, None)
    exit_code, report = run(f"build-model --warehouse {tmp_path}")
    assert exit_code == 1 and set(report["feeds"]) == {
        "ok",
        "bad_value",
        "facility_conflict",
        "generator_conflict",
    }


def test_live_refresh_requires_api_key(run, awkward_dir, tmp_path, monkeypatch, caplog):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    assert run(
        f"refresh --warehouse {tmp_path} --feeds {awkward_dir}/feeds.parquet --pull 1"
    ) == (1, None)
    assert API_KEY_VARIABLE in caplog.text


def test_named_query_writes_all_rows(run, spark, tmp_path):
    run(
        f"run top_facility_outages --dataset {sample_dataset_path('sf0.001')} --output {tmp_path}/top"
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10
