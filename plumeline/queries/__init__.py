"""Named queries that run each job or report as a single call on a folder of input tables.

Each takes ``(spark, folder)`` and returns a DataFrame. Queries that write data also take an
``output`` folder; rerunning with the same folder overwrites or resumes the existing output.
If it is omitted, they write to a new folder under ``spark.checkpoint.dir``. Date-dependent reports
take ``as_of``, which defaults to today in UTC.
"""
