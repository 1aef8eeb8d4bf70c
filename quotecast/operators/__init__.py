"""Generic DataFrame operators. They take column names as arguments and have no quote logic."""
