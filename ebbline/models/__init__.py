"""Churn classifiers, training and model selection."""
