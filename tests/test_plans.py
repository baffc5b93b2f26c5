"""Physical plans of the reports: year bounds reach the scan, no Python in the hot path."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from hirelake import tables


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_year_range_is_pushed_to_parquet(spark, data_root):
    plan = _plan(tables.hires_by_quarter(spark, str(data_root / "sf0.001")))
    assert "PushedFilters: [IsNotNull(fecha), GreaterThanOrEqual(fecha,2021-01-01T00:00)" in plan
    assert "LessThan(fecha,2022-01-01T00:00)" in plan
    assert "ReadSchema: struct<fecha:timestamp_ntz,departament_id:int,job_id:int>" in plan


def test_reports_have_no_python_nodes(spark, data_root):
    folder = str(data_root / "sf0.001")
    for job in (tables.hires_by_quarter, tables.departments_above_mean, tables.hires_by_quarter_all_years):
        plan = _plan(job(spark, folder))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "HashAggregate" in plan


def test_counts_are_combined_before_the_shuffle(spark, data_root):
    plan = _plan(tables.hires_by_quarter(spark, str(data_root / "sf0.001")))
    physical = plan.split("\n\n")[0]
    # The scan side reads: Scan -> Filter -> Project -> partial HashAggregate -> Exchange.
    assert "partial_count" in plan
    assert physical.index("HashAggregate (4)") > physical.index("Exchange (5)")


def test_line_classification_stays_in_the_jvm(spark, data_root):
    from hirelake.operators.cleaning import classify_lines
    from hirelake.specs import HIRED_EMPLOYEES

    lines = tables.read_table(spark, str(data_root / "sf0.001"), "raw_hired_employees")
    plan = _plan(classify_lines(lines, HIRED_EMPLOYEES))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Conversions are computed once in one projection and read by the next.
    assert plan.count("Project (") == 2
