"""Avro reading and writing, with the data source resolved once per session.

Spark ships Avro support as a separate module. Where it is registered, the
short name ``avro`` works; some packagings only put the implementing class on
the classpath, and Spark accepts that class name as a format name too. The
choice is made once per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_SHORT_NAME = "avro"
AVRO_CLASS_NAME = "org.apache.spark.sql.avro.AvroFileFormat"

_resolved: dict[str, str] = {}


def avro_format(spark: SparkSession) -> str:
    """The format name under which this session reads and writes Avro.

    The implementing class name is accepted whenever the module is on the
    classpath, registered or not; otherwise the short name is used.
    """
    key = spark.sparkContext.applicationId
    if key not in _resolved:
        chosen = AVRO_SHORT_NAME
        try:
            spark.sparkContext._jvm.java.lang.Class.forName(AVRO_CLASS_NAME)
            chosen = AVRO_CLASS_NAME
        except Exception:
            chosen = AVRO_SHORT_NAME
        _resolved[key] = chosen
    return _resolved[key]


def write_avro(df: DataFrame, path: str, avro_schema: str | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro files under ``path``, optionally with an explicit record schema."""
    writer = df.write.format(avro_format(df.sparkSession)).mode(mode)
    if avro_schema is not None:
        writer = writer.option("avroSchema", avro_schema)
    writer.save(path)


def read_avro(spark: SparkSession, path: str | list[str], schema: str | None = None) -> DataFrame:
    """Read Avro files under ``path``; fields keep their record names, or take those of the reader ``schema``."""
    reader = spark.read.format(avro_format(spark))
    return (reader.option("avroSchema", schema) if schema else reader).load(path)
