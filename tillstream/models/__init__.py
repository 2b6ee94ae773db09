"""Training, scoring and evaluation of models built on stored sales data."""
