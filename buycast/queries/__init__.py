"""The shop's standard jobs, preconfigured with dates and settings.

Every query takes a SparkSession and the directory containing the shop's Parquet tables, and returns
a DataFrame. Outputs are written under ``spark.checkpoint.dir``. Extracts, datasets and ground truth
are reused by reruns on the same input files; see ``sources.scratch.reusable_folder``. To write
results to a custom location, call the underlying job directly.

Where a result can be expressed in plain SQL, the matching ``_sql`` module has a reference query in
DuckDB's dialect. It documents the Spark query, and the tests compare the two.
"""
