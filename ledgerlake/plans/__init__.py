"""The jobs: each is a function ``(spark, data_dir) -> DataFrame`` reading the tables it needs."""
