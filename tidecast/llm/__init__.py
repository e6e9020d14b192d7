"""Text and embedding operators for preparing training corpora.

Every operator takes Spark DataFrames and returns one.  Nothing else in the
library imports this package.
"""
