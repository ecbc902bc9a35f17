"""Fraud models: scoring, training and evaluation."""
