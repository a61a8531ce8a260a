"""Text functions for company names, as column expressions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(name: Column) -> Column:
    """Lower-case the name and keep only Unicode letters: digits, spaces,
    punctuation and combining marks are removed, while letters such as æ, ø
    and å stay. Null stays null."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}]", "")


def char_set(text: Column) -> Column:
    """Sorted distinct characters (code points) of a text; empty for ''."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0)))


def threshold_fraction(threshold: float) -> Fraction:
    """The threshold as an exact fraction, so boundary cases compare exactly
    (0.1 means one tenth, not the nearest double)."""
    return Fraction(str(threshold)).limit_denominator(10**9)


def jaccard_distance_sets(a: Column, b: Column) -> Column:
    """1 - |A and B| / |A or B| for two character sets; 0 when both are empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(F.lit(1.0) - inter.cast("double") / union)


def within_threshold_sets(a: Column, b: Column, threshold: float) -> Column:
    """True when the character-set Jaccard distance is at most ``threshold``,
    decided in integers: (1 - t) * union <= shared."""
    t = threshold_fraction(threshold)
    inter = F.size(F.array_intersect(a, b)).cast("bigint")
    union = F.size(F.array_union(a, b)).cast("bigint")
    return (union * (t.denominator - t.numerator)) <= (inter * t.denominator)


def jaccard_distance(a: Column, b: Column) -> Column:
    """Character-set Jaccard distance of two texts; null if either is null."""
    return jaccard_distance_sets(char_set(a), char_set(b))


def within_threshold(a: Column, b: Column, threshold: float) -> Column:
    return within_threshold_sets(char_set(a), char_set(b), threshold)
