"""Domain-independent DataFrame operators.

All assume skewed data: one key, or one group of identical rows, may be a large share of the input.
"""
