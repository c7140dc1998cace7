"""Row-set operators: ordered series windows, features, holdouts, models and metrics."""
