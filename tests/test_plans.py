"""Test catalog queries on dirty and empty tables, comparing with reference SQL where available."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from lexwake.plans.catalog import QUERIES
from lexwake.scaling.scratch import materialize
from tests.compare import (
    SLOW_OPERATORS,
    assert_matches_sql,
    assert_plan_excludes,
    writes_without,
)


def get_query_sql(name):
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if get_query_sql(name):
        assert_matches_sql(result_df, get_query_sql(name), data_dir)
    else:
        assert result_df.isEmpty()
    assert_plan_excludes(result_df, SLOW_OPERATORS)


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    with writes_without(SLOW_OPERATORS):
        yield


@pytest.fixture(scope="module")
def started(request, spark, dirty_dir, empty_dir):
    """Yield futures for the selected cases, run concurrently because one small query leaves most cores idle."""
    data_dirs = {"dirty": dirty_dir, "empty": empty_dir}
    items = [item for item in request.session.items if item.function is test_query]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(check, spark, name, data_dirs[dataset])
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"),
    [(name, "dirty") for name in QUERIES if get_query_sql(name)]
    + [(name, "empty") for name in QUERIES],
)
def test_query(started, name, tables):
    started[name, tables].result()


def test_plan_check_detects_cross_join_in_materialized_step(spark):
    with pytest.raises(AssertionError, match="NestedLoop"):
        materialize(spark.range(2).toDF("a").crossJoin(spark.range(2)))
