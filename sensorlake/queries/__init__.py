"""Built-in queries: every report and job as a function of ``(spark, data_dir)`` on a snapshot.

``data_dir`` is a directory with one Parquet dataset per table, and is never modified: jobs are
replayed in the session's shared scratch space. If a query can be expressed in SQL, ``sql/`` holds
a reference statement with the same name, and the tests compare the two results.
"""
