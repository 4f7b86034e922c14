"""Prepare a corpus for training language models: extract, filter, deduplicate, tokenize and pack it."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
