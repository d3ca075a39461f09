"""Scoring, training and evaluation of classifiers on the twenty features."""
