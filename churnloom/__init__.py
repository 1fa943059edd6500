"""Subscription churn and retention analytics on Spark."""

__version__ = "0.1.0"
