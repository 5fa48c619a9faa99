"""Operators that turn a raw text corpus into training data for language models.

Task code is pickled by value, so executors need numpy, pyarrow and tokenizers but not wireloom.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
