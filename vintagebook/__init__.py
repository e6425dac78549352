"""Vintage analysis of loan portfolios on Spark.

The package turns monthly loan snapshot rows into the tables a credit
committee reads: cohort-by-age delinquency triangles, cohort curves,
channel volumes, branch risk rankings and next-cohort forecasts.

Layout:

* ``functions``  column expressions (text cleaning, date and amount parsing,
  report formatting) built from Spark built-ins only;
* ``sources``    readers for the raw snapshot table, closing workbooks and
  saved report requests;
* ``operators``  DataFrame-to-DataFrame steps that chain with
  ``DataFrame.transform``;
* ``plans``      end-to-end jobs taking ``(spark, tables_dir)``;
* ``streaming``  Structured Streaming jobs that keep the same tables current
  as closing files arrive.
"""

__all__ = ["config"]
