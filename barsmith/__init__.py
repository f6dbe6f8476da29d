"""barsmith: intraday price-bar analytics on Spark DataFrames.

Bars are five-minute OHLCV rows for any number of symbols. The library ingests
them incrementally (batch or Structured Streaming), computes rolling
indicators, rolls bars up into New York trading sessions, measures overnight
and bar-to-bar gaps and how often they close, and derives screens and
long/short signals. Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
