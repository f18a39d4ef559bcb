"""Typed loading and writing of the shop tables."""
