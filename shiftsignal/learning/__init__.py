"""Evaluation of rule-based scores against outcomes, and machine learning models."""
