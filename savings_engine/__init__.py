"""Spark jobs for retail promotion data.

The package turns raw promotion tables (offers, audiences, offer items, club
overrides, price actions and the product catalogue) into nested daily savings
records, and reports on their quality.  Every job is a plain function over
DataFrames, so Catalyst plans the whole job at once and nothing is collected
to the Spark driver.

Layout:

* ``functions``  - column expressions (ids, formats, structs, templates);
* ``operators``  - DataFrame steps (catalogue lookups, price pairs, offer
  filters and nesting, validation, intervals, graph clusters);
* ``sources``    - table readers with declared schemas, JDBC extract, sinks;
* ``plans``      - end-to-end jobs, each ``(spark, tables_dir, ...)``;
* ``streaming``  - Structured Streaming forms of the incremental jobs.
"""

from savings_engine.config import RunParams

__all__ = ["RunParams"]
