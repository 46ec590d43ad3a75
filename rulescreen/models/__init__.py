"""Statistical tests and models for rules and prices.

Functions that take an ``output`` directory save the fitted model there and score with the reloaded copy.
"""
