"""Fitting, saving and applying the direction, next-close and headline models."""
