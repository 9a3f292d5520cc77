"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Operators that score or flag documents preserve all input rows and columns and append their output columns. An
  input column with the same name as an output column is overwritten; no other names are reserved.
- Null text is treated as empty, and stays null in operators that rewrite text. Input text is never truncated.
- A document is a distinct (id, text) pair. Duplicate rows count once when compared with other documents and get the
  same result. When earlier documents take precedence, null ids sort last and documents with equal ids are tied.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
