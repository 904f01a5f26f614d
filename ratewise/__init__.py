"""ratewise: exploratory statistics, additive-effect rating models and random
forests as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers for delimited text, raw rating deliveries, the movie
  catalogue, headered CSV and compressed archives.
* ``functions`` -- column expressions (line parsing, title years, timestamps,
  statistical distributions) that stay inside the JVM.
* ``operators`` -- reusable DataFrame operators: splits, effect models,
  profiles, distributions, rank correlation, smoothing, forests, sketches.
* ``plans``     -- the named jobs over the project tables; each takes
  ``(spark, table_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming ingestion of rating deliveries.
"""

__version__ = "0.1.0"
