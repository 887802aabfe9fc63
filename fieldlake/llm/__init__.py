"""Text corpus preprocessing for language model training.

The operators take a DataFrame with ``doc_id`` and ``text`` columns. ``queries`` applies each to
the tables in a data directory. Nothing else in fieldlake depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors do not need fieldlake installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
