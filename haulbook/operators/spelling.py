"""Fuzzy matching of strings within edit distance 1, using an equi-join instead of pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.operators.partitioning import spread


def explode_edit_patterns(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each distinct string into one row per `pattern`, where a wildcard replaces a code point or is inserted.

    Two strings share a pattern if and only if they are at most one insertion, deletion or substitution
    apart: 'gap' gives '?ap', 'g?p', 'ga?', '?gap', 'g?ap', 'ga?p' and 'gap?'. A pattern is encoded
    as the wildcard position and the remaining text, so no character has to be reserved.
    """
    positions = spread(df, text_col).selectExpr(
        "*", f"explode(sequence(0, 2 * length({text_col}))) AS _place"
    )
    prefix = f"left({text_col}, int(_place div 2))"
    suffix = f"substr({text_col}, int((_place + 3) div 2))"
    return positions.selectExpr(
        *df.columns, f"concat(string(_place div 2), ':', {prefix}, {suffix}) AS pattern"
    )
