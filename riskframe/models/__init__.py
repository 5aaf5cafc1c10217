"""Boosted-tree models: fitting, early stopping, scoring and inspection.

A model set is a table with one row per tree node (see ``nodes``). Newly trained and production models
share this schema, so the same code scores, evaluates and explains both.
"""
