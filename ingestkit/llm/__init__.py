"""Operators that clean, score and pack text for language-model training data."""
