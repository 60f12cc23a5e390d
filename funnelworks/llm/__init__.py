"""Prepare text corpora for language model training: extraction, filtering, mixing, tokenization.

Operators read only the columns they reference, so extra columns never cause name collisions.
Document-level results include ``doc_id`` and ``text_hash``, which together identify rows even when
IDs are null or duplicated. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
