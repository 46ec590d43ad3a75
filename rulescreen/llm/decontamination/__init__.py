"""Detect passages that training documents share with benchmark items, using winnowing."""

from rulescreen.llm.decontamination.overlaps import find_contamination

__all__ = ["find_contamination"]
