"""Prepare text corpora for language model training: filter, redact, deduplicate, mix, pack and store.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They all treat null text as
empty, process text without truncation, and return an empty result for empty input. Extra columns never interfere with
an operator, regardless of their names. Each operator documents how it handles null and duplicate IDs.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor reruns only its own tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
