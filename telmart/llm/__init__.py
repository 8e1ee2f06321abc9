"""Operators that turn a raw document collection into language-model training data."""
