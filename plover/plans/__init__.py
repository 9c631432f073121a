"""End-to-end jobs and reports.

Each public function named after a report takes ``(spark, tables_dir)`` --
the session and the folder that holds the input tables as
``<name>.parquet`` -- and returns the result as a DataFrame.  Functions whose
names end in ``_job`` run a complete job between explicit input and output
locations.
"""
