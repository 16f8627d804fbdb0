"""End-to-end CLI tests covering scheduler and analyst workflows."""

import json

import pytest

from listinglake.cli import main
from listinglake.jobs import find_jobs
from listinglake.sources.warehouse import Warehouse


def test_load_exit_code_reports_failure_and_success(spark, tiny_dir, location, capsys):
    load_args = [
        "load",
        "--warehouse",
        location,
        "--data",
        tiny_dir,
        "--page-limit",
        "1",
    ]
    assert main(load_args) == 1
    assert main([*load_args, "--create-tables"]) == 0
    loaded_count = json.loads(capsys.readouterr().out)["silver_parts"]
    statement = "SELECT concat(:label, count(*)) FROM silver_parts"
    assert (
        main(
            [
                "sql",
                "--warehouse",
                location,
                statement,
                "--parameters",
                '{"label": "n="}',
            ]
        )
        == 0
    )
    assert loaded_count > 0 and f"n={loaded_count}|" in capsys.readouterr().out
    assert main(["stage", "silver", "--warehouse", location, "--data", tiny_dir]) == 0
    assert json.loads(capsys.readouterr().out)["silver"]["silver_parts"] == 0
    assert find_jobs()["catalog_summaries"](spark, location).count() == loaded_count
    with pytest.raises(SystemExit):
        main([*load_args, "--mode", "tle"])


def test_job_writes_output_and_fails_if_it_exists(spark, tiny_dir, location):
    job_args = ["job", "landed_cost", "--data", tiny_dir, "--output", location]
    assert [main(job_args), main(job_args)] == [0, 1]
    expected_df = find_jobs()["landed_cost"](spark, tiny_dir)
    assert spark.read.parquet(location).count() == expected_df.count()


def test_rebuilds_date_from_bronze(spark, tiny_dir, capsys):
    warehouse = Warehouse.copy_of(spark, tiny_dir, ["bronze_listings"])
    scrape_date = warehouse.scalar(
        "SELECT mode(to_date(scraped_at)) FROM bronze_listings"
    )
    assert (
        main(["rebuild", scrape_date.isoformat(), "--warehouse", warehouse.location])
        == 0
    )
    rebuilt_count = json.loads(capsys.readouterr().out)["silver_parts"]
    assert rebuilt_count == warehouse.read("silver_parts").count() > 0


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(find_jobs()) and all(line.endswith(".") for line in lines)
