"""Distributed operators: splits, features, metrics and learners."""
