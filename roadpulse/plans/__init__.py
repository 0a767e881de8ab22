"""Runnable jobs, grouped by topic.

Every job is a function ``(spark, data, ...) -> DataFrame``, where ``data`` specifies the input
table locations (see ``sources.tables.Inputs``). Jobs that write data also take an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``.sql`` files next to the jobs are DuckDB reference queries; the tests compare their results
with the job outputs.
"""
