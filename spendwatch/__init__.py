"""Card-transaction cleaning and spend-anomaly detection on Spark.

Subpackages:

* ``functions``: column expressions (feed parsing, business rules, stored types);
* ``sources``: feed files, Parquet and stored-table readers and writers;
* ``operators``: DataFrame transforms (deduplication, previous row, checks, alerts);
* ``plans``: whole jobs (clean, load, daily run, reports);
* ``streaming``: jobs that follow files or rows as they arrive.
"""

import sys

from pyspark import cloudpickle

# Functions sent to Spark's Python workers carry their code along, so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
