"""Typed readers and decoders for raw inputs: transactions, orders, change feeds, API responses."""
