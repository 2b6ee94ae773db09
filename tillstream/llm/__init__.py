"""Operators that prepare text and embeddings for training language models.

Documents are rows with `doc_id` and `text`; vectors are rows with `vec_id` and `embedding`. Unless an
operator documents otherwise, these conventions apply:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Each row is a separate document, even if it duplicates another row or has a null id.
- Empty input produces an empty result.
- Extra columns never affect the result. When they are passed through, an output column overwrites
  any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
