"""strata: history-aware analytics on Spark DataFrames.

Cumulative snapshot tables with nested history, type 2 slowly changing
dimensions, lifecycle state tracking, multi-level aggregation and sequence
analytics, written as DataFrame -> DataFrame functions over Spark's own
expressions.  ``strata.plans`` holds the ready-made jobs over the film,
player and game tables; ``strata.operators`` holds the generic building
blocks they are made of.
"""

__version__ = "0.1.0"
