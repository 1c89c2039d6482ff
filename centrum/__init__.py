"""centrum: k-means clustering of numeric vector tables on Spark.

The library reads points from delimited text or any DataFrame, picks repeatable
starting centres, runs Lloyd's algorithm while keeping every generation of centres,
labels rows by their nearest centre, merges and updates cluster summaries, and
scores clusterings by their sum of squared errors.  Every step is a DataFrame plan
that Spark optimises and distributes; only the k centres of a model ever reach
the driver.

Layout:

* ``centrum.functions`` - column expressions: vector arithmetic, distances,
  number parsing and the text form of doubles.
* ``centrum.sources``   - readers and writers for point lines, centre lines and
  the project tables.
* ``centrum.operators`` - assignment, aggregation, k-means steps and fits,
  evaluation and feature scaling.
* ``centrum.plans``     - the named jobs, each a function ``(spark, tables_dir)``.
* ``centrum.streaming`` - Structured Streaming jobs over the point stream and
  the summary feed.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship the library's code with every Python function Spark sends to its
# workers (UDFs, grouped-map functions), so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
