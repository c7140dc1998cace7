"""quotecast: next-day price-direction analytics for market quote series on Spark.

The package cleans vendor quote exports, builds rolling features and direction
labels per instrument, fits and evaluates logistic direction models, scores
daily tables and live quote streams, and reports on the live feed.  Everything
is expressed as DataFrame plans on the caller's SparkSession.
"""

__all__ = ["config"]
