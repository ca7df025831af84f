"""Text preprocessing operators for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns are ignored,
regardless of their names, and pass through filters unchanged. The rest of the library doesn't
depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
