"""Each job with a DuckDB statement returns exactly the statement's rows."""

import pytest
from compare import rows_of_duckdb, rows_of_spark

from tunevault import jobs
from tunevault.sql import oracle_queries

QUERIES = oracle_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    result = getattr(jobs, name)(spark, root)
    columns, expected = rows_of_duckdb(root, QUERIES[name])
    assert result.columns == columns
    assert rows_of_spark(result) == expected
