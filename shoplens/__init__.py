"""Review analytics and text corpus preparation on Spark.

Functions of this package travel to the executors with the jobs that use them, so
executors need pyspark, numpy, pandas and pyarrow, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
