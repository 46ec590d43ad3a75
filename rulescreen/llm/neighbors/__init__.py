"""Approximate nearest neighbor search by inner product, using Gaussian projections and kd-trees."""

from rulescreen.llm.neighbors.search import Search, nearest_neighbors

__all__ = ["Search", "nearest_neighbors"]
