"""DataFrame transformations. Rules and anchors are processed as rows, never in driver-side loops.

Raw inputs may contain any number of duplicates of a key, so they are always reduced by a map-side aggregation first.
Each ticker or rule then has at most one row per day, so its history is bounded by the number of calendar days. Only
these bounded histories are collected into a single array or window partition.
"""
