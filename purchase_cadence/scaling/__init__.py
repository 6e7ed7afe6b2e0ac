"""Utilities for distributing work evenly across a cluster when keys are skewed."""
