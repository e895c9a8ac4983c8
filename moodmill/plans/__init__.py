"""Named jobs: each is a function ``(spark, data_dir) -> DataFrame`` over the
Parquet tables of ``data_dir``, with its parameters as keyword arguments."""
