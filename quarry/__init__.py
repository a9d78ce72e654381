"""quarry: batch data movement and reporting jobs for a retail shop, written on Spark.

The package moves tables between a relational source and files, reads and cleans
delimited, JSON, Parquet, ORC, Avro and SequenceFile data with exact control of
delimiters, null tokens, codecs and file counts, and answers reporting queries
with joins, aggregates, windows, tie-aware rankings and set operations.

Layout:

* ``quarry.sources``   readers for tables, files and relational databases
* ``quarry.sinks``     exact-format writers (delimited text, codecs, file counts)
* ``quarry.functions`` column expressions (money, text, dates) and UDF shapes
* ``quarry.operators`` reusable relational building blocks (dedupe, ranking, ...)
* ``quarry.plans``     the jobs themselves, one function per report or transfer
* ``quarry.streaming`` restartable Structured Streaming jobs
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "plans", "session", "sinks", "sources", "streaming"]
