"""Structured Streaming views of carts, stock and order state."""
