"""Domain-agnostic DataFrame operators that take column names as arguments.

They assume missing values are always NULL. The readers in ``riskframe.sources`` guarantee this; use
``cleaning.nan_to_null`` to normalise DataFrames from other sources.
"""
