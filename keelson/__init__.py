"""keelson: log, file, document, cell-table, key-value and message-stream analytics on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` operators and ``Column`` builders:

* ``keelson.functions``  - column expressions (tokenisers, field splitting, coercions, row keys)
* ``keelson.operators``  - batch operators (reports, rankings, cell tables, search, documents, keyed state)
* ``keelson.sources``    - readers and writers (text, delimited, workbooks, file trees, cell tables)
* ``keelson.streaming``  - Structured Streaming jobs over message logs
* ``keelson.plans``      - ready-made jobs over the standard tables, each ``(spark, table_dir) -> DataFrame``
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in executor Python workers (pandas user code, file parsers, per-key folds)
# are shipped with the task rather than imported there, so executors need only PySpark, pandas
# and PyArrow, not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
