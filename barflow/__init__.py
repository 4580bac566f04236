"""barflow: Spark-native analytics for one-minute market price bars.

Decode exchange payloads into typed Bronze bars, build Silver features per
symbol, keep an append-only history, report on prices and volumes, train and
serve short-horizon price models on chronological splits, in batch or as
Structured Streaming jobs.  See :mod:`barflow.jobs` for runnable jobs.
"""

__version__ = "0.1.0"
