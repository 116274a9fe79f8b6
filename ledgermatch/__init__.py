"""ledgermatch: two-way matching of purchase orders against invoices on Apache Spark.

The package is organised the way the data flows:

* ``sources``    read stored tables, drop folders and raw workbooks;
* ``functions``  column expressions shared by several jobs (cell parsing, keys, encodings);
* ``operators``  DataFrame -> DataFrame building blocks (validation, ingest, matching, audit);
* ``plans``      end-to-end batch jobs that read, judge, write and report;
* ``streaming``  the same jobs fed by Structured Streaming.

``ledgermatch.queries`` exposes every job as a function of ``(spark, tables_dir)``.
"""

__all__ = ["schemas"]
