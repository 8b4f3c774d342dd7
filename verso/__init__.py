"""verso: a Spark-native engine for lyrics search and comment corpus preparation.

Modules:

* ``verso.functions`` - Column expressions (text cleaning, tokenizing, n-grams).
* ``verso.operators`` - DataFrame -> DataFrame operators (index, search, validation,
  de-duplication, grams, sketches, threads, labels, classifier).
* ``verso.sources`` - typed readers and writers (CSV, JSON, Parquet, versioned stores).
* ``verso.plans`` - end-to-end jobs that take ``(spark, data_dir)``.
* ``verso.streaming`` - Structured Streaming jobs over arriving dump files.
"""

__version__ = "0.1.0"
