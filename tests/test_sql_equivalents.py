"""Every exactly specified report equals its DuckDB statement, on clean and odd tables."""

import pytest
from compare import compare, data_dir

from strata.operators import sql_equivalents as operator_sql
from strata.plans import jobs
from strata.sources import sql_equivalents as source_sql

STATEMENTS = {**operator_sql.BY_QUERY, **source_sql.BY_QUERY}
ORDERED = {"messages_in_offset_order"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_root, folder, name):
    tables = data_dir(folder)
    problems = compare(getattr(jobs, name)(spark, tables), tables, STATEMENTS[name], ordered=name in ORDERED)
    assert problems == []
