"""Learners and model-agnostic validation, search and ensemble methods."""
