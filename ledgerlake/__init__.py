"""ledgerlake: order, invoice, weather and user-export data jobs on Spark.

Subpackages:

* ``functions`` – column expressions (parsing landed text, names, money, dates);
* ``operators`` – DataFrame building blocks (dedup, joins, ranking, loads, checks);
* ``sources`` – readers and writers (landed files, audited tables, sinks, marks);
* ``plans`` – the jobs, each a function ``(spark, data_dir) -> DataFrame``;
* ``streaming`` – Structured Streaming jobs that keep keyed tables current.
"""
