"""Slow, simple reference implementations of the library's algorithms."""

from functools import cache


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings, counted in code points."""

    @cache
    def suffix_distance(i: int, j: int) -> int:
        if i == len(a) or j == len(b):
            return len(a) - i + len(b) - j
        return min(
            suffix_distance(i + 1, j) + 1,
            suffix_distance(i, j + 1) + 1,
            suffix_distance(i + 1, j + 1) + (a[i] != b[j]),
        )

    return suffix_distance(0, 0)
