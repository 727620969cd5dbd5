"""Operators for preparing language-model training data.

Each module holds one operator with a general interface over any table with a text
column, and the job that applies it to the shop's own ``documents`` or ``pages``.
"""
