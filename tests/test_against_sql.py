"""Each job over a folder of tables agrees with its DuckDB statement."""

from __future__ import annotations

from collections import Counter

import pytest

from hirelake import tables
from hirelake.plans import sql
from tests.conftest import duck

# Statement name -> job over a table folder. The two action names differ from their functions.
JOBS = {name: getattr(tables, name) for name in sql.available() if hasattr(tables, name)}
JOBS["backup_tables"] = tables.backup_all_tables
JOBS["restore_tables"] = tables.restore_all_tables
# Jobs whose statement fixes the row order as well as the rows.
ORDERED = {"hires_by_quarter", "departments_above_mean", "hires_by_quarter_all_years",
           "departments_above_mean_all_years", "raw_to_quarterly_report", "raw_to_above_mean_report"}


def _norm(value):
    return round(value, 9) if isinstance(value, float) else value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, data_root, folder, name):
    tables_dir = data_root / folder
    got = [tuple(map(_norm, r)) for r in JOBS[name](spark, str(tables_dir)).collect()]
    expected = [tuple(map(_norm, r)) for r in duck(tables_dir).execute(sql.statement(name)).fetchall()]
    if name in ORDERED:
        assert got == expected
    else:
        assert Counter(map(repr, got)) == Counter(map(repr, expected))
