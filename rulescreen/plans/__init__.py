"""Batch jobs. Each takes paths and parameters, writes its outputs and returns its main result.

``output`` is always a job-specific directory for reports and quarantined rows.
"""
