"""Built-in jobs for the subscription tables.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each job with an exact result is
tested against a reference query in plain DuckDB SQL, stored next to it as ``<job>.sql``.
"""
