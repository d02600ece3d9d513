"""Fitting, scoring and evaluating models with MLlib."""
