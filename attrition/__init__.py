"""attrition: customer-attrition analytics as Spark DataFrame jobs.

The package cleans customer snapshots and raw exports, validates scoring
requests, derives behavioural features, trains and applies boosted-tree
attrition models, explains scores, and monitors served scores for drift and
quality.  Every operator is a function from DataFrames to DataFrames so that
Catalyst plans the whole job; jobs in :mod:`attrition.plans` read the stored
tables from a folder given as an argument.
"""

__version__ = "0.1.0"
