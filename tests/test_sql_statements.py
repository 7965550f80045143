"""Each query with a SQL statement returns the same rows as DuckDB running it."""

import pytest

from meteolake.plans import approx, loads, maps, quality, reports, responses, timeseries
from meteolake.plans.sql import all_sql
from tests.compare import assert_same_rows, duckdb_rows

MODULES = [reports, quality, loads, timeseries, responses, approx, maps]


def plan_function(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


STATEMENTS = sorted(all_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, tables_dir, folder, name):
    path = f"{tables_dir}/{folder}"
    df = plan_function(name)(spark, path)
    cols, expected = duckdb_rows(all_sql()[name], path)
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows([tuple(r) for r in df.collect()], expected, f"{name}@{folder}")
