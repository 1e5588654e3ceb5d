"""Preparation of text corpora for language-model training.

Each module holds one operator over a documents or pages table: main-text
extraction, exact and near deduplication, edit-sensitive fingerprints, sampled
segmentations, repeated-line removal, host reputation, secret scanning,
language identification and sequence packing. ``jobs`` applies them to the
tables of a data folder.

Python functions of this package are pickled by value, so the executors run
them without having the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
