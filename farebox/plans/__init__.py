"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A job reads the Parquet tables it needs from ``tables_dir``, runs the
operators of ``farebox.operators`` and, where its purpose is to publish a
table, writes it under the shared folder named by ``spark.checkpoint.dir``.
Each module also states, as DuckDB SQL over the same tables, what its
jobs return, so that tests can compare the two.
"""
