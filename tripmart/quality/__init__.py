"""Data quality checks for the source and its update feed, and loads that enforce them."""
