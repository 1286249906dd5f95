"""Operators that turn a large corpus of documents into training data."""
