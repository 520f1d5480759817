"""Corpus preparation for language-model training.

Each module holds one operator over tables of texts or web pages; ``queries``
applies them to whole tables.  Functions that run on executors travel with the
job, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
