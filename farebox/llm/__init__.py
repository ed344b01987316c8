"""Operators for preparing text corpora as training data.

Each module holds one operator with a general interface, and a function of
``(spark, data_dir)`` that applies it to a whole table.  Nothing else in the
library imports this subpackage."""
