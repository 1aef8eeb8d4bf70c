"""Jobs that post-process existing model predictions."""
