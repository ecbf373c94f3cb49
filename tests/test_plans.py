"""Tests that each job returns its documented columns and matches any DuckDB reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from curbwatch.plans.catalog import all_plans, get_reference_sql
from tests.support import assert_matches_sql

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]
JOBS_DOC_LINES = (
    (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8").splitlines()
)
# These jobs return a citywide grand total row even on empty input.
PLANS_WITH_GRAND_TOTAL = {"district_rollup", "approx_reporting_sensors"}


@pytest.fixture(scope="module")
def row_counts(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run and validate the selected jobs concurrently, as a single job leaves most cores idle."""

    def run_and_validate(name: str, data_dir: str, force_salting: bool) -> int:
        session = spark.newSession()
        if force_salting:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        result = PLANS[name](session, data_dir)
        sql = get_reference_sql(PLANS[name])
        (doc_line,) = (
            line for line in JOBS_DOC_LINES if line.startswith(f"| `{name}` |")
        )
        assert doc_line.endswith(f"| {', '.join(result.columns)} |")
        return (
            assert_matches_sql(result, sql, data_dir) if sql else len(result.collect())
        )

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (name, data): pool.submit(
                run_and_validate,
                name,
                request.getfixturevalue(data),
                data == "messy_dir",
            )
            for name, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_dir"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_reference_sql(row_counts, name, data):
    row_counts[name, data].result()


@pytest.mark.parametrize("data", ["messy_dir"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_reference_sql_on_messy_data_with_salted_joins(row_counts, name, data):
    assert row_counts[name, data].result() > 0


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", PLANS)
def test_runs_on_empty_tables(row_counts, name, data):
    assert row_counts[name, data].result() == (name in PLANS_WITH_GRAND_TOTAL)
