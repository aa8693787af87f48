"""Predictive and clustering models trained on hospital records.

Predictive models train on data before a cutoff and score data after it. Predictions are returned alongside
the actual outcomes, so accuracy can be evaluated directly from the result.
"""
