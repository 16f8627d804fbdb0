"""Check each job that has a companion SQL file against the DuckDB result for that SQL."""

from pathlib import Path

import pytest

import listinglake
from listinglake.operators.ordered import HOT_KEY_ROWS_SETTING
from tests.support.awkward import write_edge_case_tables
from tests.support.frames import assert_same_rows, run_sql
from tests.support.jobs import run_selected_jobs

SQL_STATEMENTS = {
    file.stem: file.read_text(encoding="utf-8")
    for file in sorted(Path(listinglake.__file__).parent.rglob("*.sql"))
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture(scope="module")
def on_samples(request, spark, data_dir):
    return run_selected_jobs(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(HOT_KEY_ROWS_SETTING, "12")
    return run_selected_jobs(request, hot_key_session, awkward_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_data(on_samples, data_dir, name):
    _, rows = on_samples[name].result()
    assert rows
    assert_same_rows(rows, run_sql(data_dir, SQL_STATEMENTS[name]))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    on_awkward, awkward_dir, name
):
    _, rows = on_awkward[name].result()
    assert_same_rows(rows, run_sql(awkward_dir, SQL_STATEMENTS[name]))
