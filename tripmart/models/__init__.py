"""Models trained on historical trips. Training takes one or two aggregations, and scoring is a join."""
