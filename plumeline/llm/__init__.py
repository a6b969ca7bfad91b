"""Text corpus preparation for language model training.

Nothing else in the library imports this package. See ``README.md`` in this folder.
"""

import sys

from pyspark import cloudpickle

# Pickle the array routines by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
