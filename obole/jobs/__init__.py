"""Jobs that persist their results. All are safe to interrupt at any point and rerun.

Each module ends with its ``query_*`` functions, which write the job's output to a new folder under
``spark.checkpoint.dir`` and return rows read back from it. ``sql/`` holds their reference SQL.
"""
