"""The command-line actions end to end on a small landing folder."""

from __future__ import annotations

import json
from pathlib import Path

from hirelake.cli import main
from hirelake.session import run_id


def test_load_backup_restore_report(spark, scratch, capsys):
    root = Path(scratch.replace("file:", ""))
    landing = root / "landing"
    landing.mkdir(parents=True)
    # Made-up landed files, one hire with an unreadable time.
    (landing / "jobs.csv").write_text("1,Analyst\n2,Clerk\n")
    (landing / "departments.csv").write_text("1,Sales\n2,Legal\n,Nobody\n")
    (landing / "hired_employees.csv").write_text(
        "1,Ana,2021-01-15T09:00:00Z,1,1\n2,Bo,2021-05-01,1,2\n3,Cy,2021-08-01,2,1\n4,Di,yesterday,2,1\n"
    )
    db = "cli_" + run_id().replace("-", "_").lower()
    common = ["--database", db, "--location", str(root / "warehouse")]
    assert main(["LOAD", *common, "--landing", str(landing), "--zones", str(root / "zones")], spark) == 1
    assert main(["LOAD", *common, "--landing", str(landing), "--zones", str(root / "zones"),
                 "--resume", "--on-bad-value", "reject", "--null-marker", "NULL", "--width-unit", "bytes"], spark) == 0
    lines = [json.loads(x) for x in capsys.readouterr().out.splitlines()]
    assert [(x["table_name"], x["status"]) for x in lines[-3:]] == [
        ("jobs", "skipped"), ("departments", "skipped"), ("hired_employees", "loaded")
    ]
    assert spark.table(f"{db}.hired_employees").count() == 3
    assert main(["BACKUP", *common, "--backup", str(root / "backup")], spark) == 0
    assert main(["RESTORE", *common, "--backup", str(root / "backup"), "--tables", '["departments", "jobs"]'], spark) == 0
    assert main(["REPORT", *common, "--report", "quarterly", "--year", "2021", "--out", str(root / "report")], spark) == 0
    doc = json.loads(spark.read.text(str(root / "report")).first()["value"])
    assert doc == [
        {"departament": "Legal", "job": "Analyst", "Q1": 0, "Q2": 0, "Q3": 1, "Q4": 0},
        {"departament": "Sales", "job": "Analyst", "Q1": 1, "Q2": 0, "Q3": 0, "Q4": 0},
        {"departament": "Sales", "job": "Clerk", "Q1": 0, "Q2": 1, "Q3": 0, "Q4": 0},
    ]
