"""Point-in-time market features, screening, training and daily signals on Spark.

Operators take and return DataFrames; jobs in :mod:`marketfold.plans` compose
them and, where a job keeps a table, write it through :mod:`marketfold.operators.store`.
"""

__version__ = "0.1.0"
