"""Sketches, iterative algorithms and ML models that complement the rule-based pipeline."""
