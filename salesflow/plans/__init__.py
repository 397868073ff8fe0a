"""Named queries that run the library's jobs and reports on the tables in a data directory.

Each query takes `(spark, data_dir)` and returns a DataFrame with amounts as doubles. Queries that
write output use a scratch folder on shared storage and return the data read back from it. Where a
result can be expressed in plain SQL, the tests compare it with the reference in `sql/<name>.sql`.
"""
