"""caisse: sales and customer analytics on Apache Spark.

The package turns raw sales and customer documents, landed CSV files and
JSON seed files into revenue reports by product, city and customer, keeps
them current with Structured Streaming and serves them with fallbacks.

Layout:
  functions/  column-level helpers (number parsing, exact rounding, text)
  operators/  DataFrame -> DataFrame building blocks (joins, aggregates,
              ranking, validation, sketches)
  sources/    readers and writers (tables, landed CSV, seed JSON, stored
              reports, versioned collections and report folders)
  plans/      the reports and batch jobs, each as a function of
              (spark, tables_dir) returning a DataFrame
  streaming/  Structured Streaming versions of the live reports
"""

__version__ = "0.1.0"
