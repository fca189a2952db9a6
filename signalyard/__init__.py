"""signalyard: a Spark-native equity signal engine.

From daily bars, fundamentals, earnings dates, option chains and landed API
payloads, it computes technical indicators, point-in-time valuation ratios,
sector and benchmark aggregates, rule-based buy and sell signals, strategy
scores and an earnings straddle screen.  Every operator is a plain
``DataFrame -> DataFrame`` function; the jobs in ``signalyard.plans`` chain
them over a folder of Parquet tables.
"""

__all__ = ["session"]
