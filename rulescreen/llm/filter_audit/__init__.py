"""Audit what each document filter removes, and the resulting losses, for every possible filter order."""

from rulescreen.llm.filter_audit.counters import audit_filter_orders
from rulescreen.llm.filter_audit.filters import (
    FILTER_COLUMNS,
    TextLimits,
    flag_documents,
)

__all__ = ["FILTER_COLUMNS", "TextLimits", "audit_filter_orders", "flag_documents"]
