"""Text preprocessing for language model training: cleaning, deduplication, scoring, mixing, tokenizing and sharding."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
