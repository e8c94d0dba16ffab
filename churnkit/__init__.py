"""Spark-native subscriber-churn analytics.

Turns a wide subscriber table and long contact and app-usage tables into
model-ready features, profiles cohorts, rebalances skewed classes, trains and
tunes MLlib classifiers, and scores, evaluates and explains them.  Every
operator is a function from DataFrames to a DataFrame so that Catalyst plans
the whole job and the work is spread over the cluster.
"""

__all__ = ["jobs"]
