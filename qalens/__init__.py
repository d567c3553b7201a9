"""Analytics over question-and-answer community data, built on Spark DataFrames."""

__version__ = "0.1.0"
