"""Subscriber churn analytics on Spark, from free-text account descriptions to risk tiers."""

__version__ = "0.1.0"
