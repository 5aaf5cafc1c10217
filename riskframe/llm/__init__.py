"""Operators that prepare a text corpus for training a language model.

All operators take DataFrames with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- NULL text is treated as an empty string. NULLs in other columns are passed through or ignored.
- Rows with a NULL ``doc_id`` cannot be referenced, so they are dropped.
- A ``doc_id`` identifies one text. Rows with the same ID are duplicates, and each produces its own output row.
- Texts of any length are processed without truncation.
- Empty input produces an empty result with the usual schema.
- Extra columns do not affect an operator. Any that share a name with an output column are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value with each task, so executors need their dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
