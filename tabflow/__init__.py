"""tabflow: a Spark-native film catalogue pipeline.

It takes a raw, messy film catalogue all the way to live predictions:
typing and cleaning text fields, profiling columns, deriving features and a
hit label, training and comparing binary classifiers, and scoring a stream of
JSON requests with every saved model.  Every step is a DataFrame, MLlib or
Structured Streaming operator, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
