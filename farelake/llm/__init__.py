"""Operators that turn a text corpus into training data for language models.

Documents have `doc_id` and `text`, embeddings have `vec_id` and `embedding`, and conversations have
`conv_id`, `turn`, `role` and `text`. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Task code is pickled by value, so executors do not need the library installed. It must
# therefore reference functions directly by name, and use none from outside this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
