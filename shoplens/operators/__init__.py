"""Batch operators over the shop tables: each is a function of DataFrames."""
