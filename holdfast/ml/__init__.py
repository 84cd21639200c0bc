"""Spark ML models: the gradient-boosted churn model, its tuning and explanations, and simpler related models."""
