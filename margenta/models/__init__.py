"""Estimates and fitted models: sketches, samples, trends, forecasts and classifiers."""
