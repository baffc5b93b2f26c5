"""hirelake: batch ingestion, backup and reporting for a hiring star schema, on Spark.

Landed CSV files are cleaned and loaded into typed warehouse tables, with
incomplete or unconvertible lines quarantined; tables are backed up to Avro
snapshots and restored from them after validation; and the hiring reports
(hires per department and job by quarter, departments hiring above the mean)
are answered as DataFrames or JSON documents.
"""

__version__ = "0.1.0"
