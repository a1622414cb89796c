"""Operators that prepare text, chats and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code along, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
