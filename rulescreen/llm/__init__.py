"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

The rest of ``rulescreen`` does not depend on this package. Row-wise operators add result columns to their input,
overwriting existing columns of the same name. Duplicate rows produce identical results.
"""
