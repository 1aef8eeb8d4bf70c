"""Feature views for the models, and the jobs that return them as tables."""
