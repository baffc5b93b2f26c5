"""Loads that treat each landed file as a unit.

A file can be taken entirely or not at all, so that a supplier corrects and
sends one file again instead of hunting for the lines that went missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from hirelake.operators.cleaning import BAD, REJECTED, VALID, quarantine_columns
from hirelake.plans.load import Zones, stage_lines, typed_rows
from hirelake.session import run_id, work_root
from hirelake.sources.files import remove_own_folder
from hirelake.sources.warehouse import SOURCE, Warehouse
from hirelake.sources.zones import write_zone
from hirelake.specs import Column, TableSpec


def load_whole_files(spark: SparkSession, warehouse: Warehouse, spec: TableSpec, records: DataFrame, zones: Zones) -> DataFrame:
    """Append the files of ``records`` (told apart by ``src_file``) whose complete records all convert.

    A file with a complete but bad record is refused: nothing of it is loaded or
    quarantined. Of all other files, complete records are appended and incomplete
    ones quarantined. Returns the report, which is also kept in the files zone:
    ``src_file, refused, n_read, n_rejected, n_bad`` for each file.
    """
    warehouse.create_if_absent(spec)
    stage = f"{work_root(spark)}/hirelake/staging/{spec.name}-{run_id()}"
    status = F.col("status")
    try:
        staged, _ = stage_lines(spark, spec, records, stage)
        report = staged.groupBy("src_file").agg(
            (F.count_if(status == BAD) > 0).alias("refused"),
            F.count(F.lit(1)).alias("n_read"),
            F.count_if(status == REJECTED).alias("n_rejected"),
            F.count_if(status == BAD).alias("n_bad"),
        )
        report.write.mode("overwrite").parquet(zones.files(spec.name))
        report = spark.read.schema(report.schema).parquet(zones.files(spec.name))
        taken = staged.join(report.where("NOT refused"), "src_file", "left_semi")
        write_zone(taken.where(status == REJECTED).select(quarantine_columns(spec)), zones.rejects(spec.name))
        warehouse.append(spec, typed_rows(taken.where(status == VALID)))
        return report
    finally:
        remove_own_folder(spark, stage)


# What is known of each delivered file: a fingerprint of its lines and what its latest delivery did.
def _files_spec(spec: TableSpec) -> TableSpec:
    text, number = StringType(), LongType()
    columns = {"src_file": text, "fingerprint": text, "status": text, "n_removed": number, "n_appended": number, "run": text}
    return TableSpec(f"{spec.name}_files", tuple(Column(n, t, n) for n, t in columns.items()), key="src_file")


def _rejects_spec(spec: TableSpec) -> TableSpec:
    return TableSpec(f"{spec.name}_rejects", tuple(Column(n, StringType(), n) for n in ["src_file", *spec.file_names]), key="src_file")


def fingerprints(lines: DataFrame, fields: list[str]) -> DataFrame:
    """``src_file, fingerprint``: equal for files with the same lines, in any order.

    It joins the number of lines with two sums of 64-bit hashes over the line's
    fields; a null field differs from every text.
    """
    marked = [x for f in fields for x in (F.isnull(f), F.col(f))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *marked).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return lines.groupBy("src_file").agg(F.concat_ws(" ", F.count(F.lit(1)).cast("string"), *sums).alias("fingerprint"))


def load_deliveries(spark: SparkSession, warehouse: Warehouse, spec: TableSpec, lines: DataFrame) -> DataFrame:
    """Load landed files that may have been sent before under the same name.

    A file whose lines are all as in its last delivery is left alone. A corrected
    one replaces what its last delivery brought, in the table and in the quarantine
    table ``<table>_rejects``; equal rows of other files stay. The table
    switches to the new rows in one step. A load that stopped is simply run again:
    rows that it left behind are replaced, because every row keeps its file's name.

    Returns ``src_file, status, n_removed, n_appended`` for each file of ``lines``,
    with the status ``new``, ``unchanged`` or ``corrected``. It is also kept in
    ``<table>_files``.
    """
    files_spec, rejects_spec = _files_spec(spec), _rejects_spec(spec)
    for each in (spec, files_spec, rejects_spec):
        warehouse.create_if_absent(each)
    run = run_id()
    stage = f"{work_root(spark)}/hirelake/staging/{spec.name}-{run}"
    known = warehouse.table(files_spec.name)
    status = F.when(F.isnull("known"), "new").when(F.col("known") == F.col("fingerprint"), "unchanged").otherwise("corrected")
    fields = [c for c in ("line_no", *spec.file_names, "overflow") if c in lines.columns]
    try:
        files = (
            fingerprints(lines, fields)
            .join(known.select("src_file", F.col("fingerprint").alias("known")), "src_file", "left")
            .select("src_file", "fingerprint", status.alias("status"))
        )
        files.write.parquet(f"{stage}/files")
        files = spark.read.schema(files.schema).parquet(f"{stage}/files")
        changed = files.where("status <> 'unchanged'").select("src_file")
        staged, _ = stage_lines(spark, spec, lines.join(changed, "src_file", "left_semi"), f"{stage}/lines")
        valid = F.col("status") == VALID

        rows = warehouse.with_source(spec)
        old = rows.join(changed, F.col(SOURCE) == F.col("src_file"), "left_semi").groupBy(F.col(SOURCE).alias("src_file"))
        old = old.agg(F.count(F.lit(1)).alias("n_removed"))
        old.write.parquet(f"{stage}/removed")
        old = spark.read.schema(old.schema).parquet(f"{stage}/removed")
        appended = staged.where(valid).groupBy("src_file").agg(F.count(F.lit(1)).alias("n_appended"))
        report = files.join(old, "src_file", "left").join(appended, "src_file", "left").fillna(0, ["n_removed", "n_appended"])

        if old.isEmpty():
            warehouse.append(spec, typed_rows(staged.where(valid)))
        else:
            others = rows.join(changed, F.col(SOURCE) == F.col("src_file"), "left_anti")
            warehouse.replace(spec, others.unionByName(typed_rows(staged.where(valid))))
        rejects = staged.where(~valid).select("src_file", *quarantine_columns(spec))
        others = warehouse.table(rejects_spec.name).join(changed, "src_file", "left_anti")
        warehouse.replace(rejects_spec, others.unionByName(rejects))
        others = known.join(files, "src_file", "left_anti")
        warehouse.replace(files_spec, others.unionByName(report.withColumn("run", F.lit(run))))
        result = warehouse.table(files_spec.name).where(F.col("run") == run)
        return result.select("src_file", "status", "n_removed", "n_appended")
    finally:
        remove_own_folder(spark, stage)
