"""Readers for the input tables, and writers for prices, features and predictions."""
