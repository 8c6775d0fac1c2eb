"""Key-range slicing of a JDBC read: one WHERE clause per slice."""

from __future__ import annotations


def sql_slice_predicates(column_sql: str, bounds: list) -> list[str]:
    """Predicates that cover every row exactly once: NULL keys fall in the first slice.

    ``bounds`` are the inner boundaries, ascending; the outer slices are open-ended.
    """
    if not bounds:
        return ["1=1"]
    lits = [repr(int(b)) if float(b).is_integer() else repr(float(b)) for b in bounds]
    preds = [f"({column_sql} < {lits[0]} OR {column_sql} IS NULL)"]
    for lo, hi in zip(lits, lits[1:]):
        preds.append(f"({column_sql} >= {lo} AND {column_sql} < {hi})")
    preds.append(f"{column_sql} >= {lits[-1]}")
    return preds
