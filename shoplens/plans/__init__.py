"""Composite jobs: one function of (spark, path) per registered job."""
