"""End-to-end jobs over a folder of tables.

Every job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame: the report itself, or for jobs that deliver to a sink, what the
sink holds afterwards, read back.  Jobs that write place their output below
the session's ``spark.checkpoint.dir`` unless given an explicit path.
"""
