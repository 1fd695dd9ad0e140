"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents or pages and the names of its input columns. Null text is
treated as empty, and text is never truncated. Row-wise operators add columns to their input,
overwriting any with the same name. Operators that compare documents return one narrow row
per input row, which avoids column name collisions.
"""
