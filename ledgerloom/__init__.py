"""ledgerloom: retail-bank landing data turned into validated, historized, query-ready tables on Apache Spark.

The package is organised by what the code does:

* ``functions``  -- column expressions (text cleaning, calendar arithmetic, exact money).
* ``sources``    -- readers for landed tables and delivered CSV lines, and their parsers.
* ``operators``  -- reusable DataFrame operators: quality rules and quarantine, slowly changing
  dimensions, sketches, graph components, dashboard filters, outlier scores.
* ``streaming``  -- restartable Structured Streaming writers built on those operators.
* ``plans``      -- the bank flow and its reports, expressed with the pieces above; every public
  job there takes ``(spark, data_dir)`` and returns a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
