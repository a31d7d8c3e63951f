"""Presence/absence modelling on wide bird-checklist records, built on Spark.

The package reads raw delimited lines, cleans missing-value markers, turns a
species count into a presence label, splits the rows repeatably, trains a
decision tree, a random forest, gradient-boosted trees and a logistic
regression on overlapping samples, combines them by vote, saves and reloads
the models, and scores prediction files against truth files.  Every step is a
DataFrame transformation or a ``pyspark.ml`` estimator.
"""

__version__ = "0.1.0"
