"""Built-in jobs that run on a directory of input tables.

Each job takes `(spark, data_dir)` plus optional keyword arguments and returns a DataFrame. Jobs
that write take a `root` directory, by default a new one under `spark.checkpoint.dir`. Streaming
jobs stop after processing all available input, and resume when called again with the same `root`.

If a job can be expressed in SQL, an adjacent `<job>.sql` file holds the equivalent DuckDB query.
The tests compare the two results.
"""
