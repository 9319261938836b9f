"""A Spark warehouse that traces hospital supplies from purchase to delivery, clinical use and billing."""

__version__ = "0.1.0"
