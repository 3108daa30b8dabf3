"""Small builders for the reference SQL texts (DuckDB) kept beside the
queries. DuckDB divides decimals into doubles, so a rounded ratio is written
as exact integer arithmetic instead: both sides are scaled to whole cents and
rounded half away from zero with integer division."""

from __future__ import annotations


def round_div(num: str, den: str, factor: int = 1, places: int = 2) -> str:
    """SQL for round(num x factor / den, places), half away from zero, exact.

    ``num`` and ``den`` must be exact values with at most two decimals
    (counts or cents); NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    n = f"CAST(({num}) * {factor * scale * 100} AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {scale}.0 END)")
