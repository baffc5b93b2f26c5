"""The whole corpus pipeline over a small corpus."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_runs_over_all_stages(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder).cache()
    assert result.columns == [*docs.columns, "position", "ids", "decoded"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()


def test_the_written_order_survives_reading_back(spark, scratch):
    # Later files are larger, and Spark reads larger files first.
    rows = spark.range(3000).selectExpr("id", "repeat(cast(id as string), cast(id / 50 as int)) AS text", "0 AS position")
    rows.repartitionByRange(5, "id").sortWithinPartitions("id").write.parquet(scratch)
    back = corpus_pipeline.in_written_order(spark.read.parquet(scratch))
    assert back.columns == ["id", "text", "position"]
    assert [r["id"] for r in back.orderBy("position").collect()] == list(range(3000))
