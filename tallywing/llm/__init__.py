"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame with `doc_id` and `text` and follows these conventions:

- Null text is treated as an empty string. Text is never truncated.
- `doc_id` is the document key. Duplicate IDs keep the row with the maximum `text` value, and rows
  with a null ID are dropped; both cases are counted in a logged warning.
- Ties are broken by the smallest `doc_id`.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

The rest of the library does not import this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
