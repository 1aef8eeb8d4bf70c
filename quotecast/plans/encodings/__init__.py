"""Jobs that encode categorical and slot columns as numeric features."""
