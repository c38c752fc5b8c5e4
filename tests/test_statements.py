"""Check each report that has a SQL equivalent against DuckDB's result on the same tables."""

import pytest

from airledger.catalog import REPORTS
from airledger.statements import load_statements
from tests.comparison import assert_matches_sql

STATEMENTS = load_statements()


def test_every_sql_statement_has_matching_report():
    assert set(STATEMENTS) <= set(REPORTS)


@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        REPORTS[name](spark, data_dir).toArrow(), STATEMENTS[name], data_dir
    )
