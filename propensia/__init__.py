"""propensia: propensity and scorecard analytics on Spark.

Curate a customer x month panel, profile it, split it out of time, fit
cleaning, binning, encoding and selection on training months only, train and
score Spark ML models, and monitor deployed scores, all as DataFrame plans.
"""

__all__ = ["session"]
