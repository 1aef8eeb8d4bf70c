"""Model training jobs.

Every job trains on all of its rows. Default arguments configure small models. The `@job(...)`
decorator holds the tuned hyperparameters, which the CLI uses with `--size full`.
"""
