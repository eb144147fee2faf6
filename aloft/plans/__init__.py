"""End-to-end jobs over a folder of tables.

Every job function takes ``(spark, tables_dir)``: the folder holding the
``flight_records``, ``weather_daily`` and ``airports`` tables.  Jobs that
persist results write under the shared work folder (``spark.checkpoint.dir``).
Reference SQL (DuckDB dialect, over views named after the tables) sits
beside the jobs whose result it states exactly; the test suite compares the
two.
"""
