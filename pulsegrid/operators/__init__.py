"""Operators: DataFrame -> DataFrame functions, usable on batch and streaming frames."""
