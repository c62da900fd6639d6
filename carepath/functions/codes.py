"""Column expressions over namespaced codes and label lists.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_namespace(c: Column | str) -> Column:
    """Bare code of ``NS:code``: the text between the first ':' and the next.

    A value without ':' (or null) gives null; nothing is trimmed. ``get`` is
    used instead of ``[]`` so that malformed values never raise in ANSI mode.
    """
    c = _c(c)
    return F.when(F.instr(c, ":") > 0, F.get(F.split(c, ":"), 1))


def in_codes(code: Column | str, codes: Sequence[str]) -> Column:
    """0/1 flag: exact (case- and space-sensitive) membership; null gives 0."""
    return F.when(_c(code).isin(list(codes)), 1).otherwise(0)


def starts_with_any(code: Column | str, prefixes: Sequence[str]) -> Column:
    """0/1 flag: the code starts with one of the prefixes; no prefix matches nothing."""
    code = _c(code)
    if not prefixes:
        return F.lit(0)
    cond = reduce(lambda a, b: a | b, [code.startswith(p) for p in prefixes])
    return F.when(cond, 1).otherwise(0)


def flag_col(set_name: str, scope: str | None = None) -> str:
    """Name of the 0/1 flag column of a code set, optionally in a scope."""
    return f"f_{set_name}" if scope is None else f"f_{scope}_{set_name}"


def set_flag_columns(code: Column | str, code_sets: Iterable[tuple[str, Sequence[str]]],
                     scope: str | None = None) -> list[Column]:
    """One 0/1 flag column per code set."""
    return [in_codes(code, codes).alias(flag_col(name, scope)) for name, codes in code_sets]


def labels_from_flags(names: Sequence[str], flag: Mapping[str, Column] | None = None,
                      scope: str | None = None) -> Column:
    """Array of the names whose flag is 1, in the given order (empty when none)."""
    def f(n: str) -> Column:
        return flag[n] if flag is not None else F.col(flag_col(n, scope))
    return F.array_compact(F.array(*[F.when(f(n) == 1, F.lit(n)) for n in names]))


def has_label(labels: Column | str, name: str) -> Column:
    """True when the label list holds ``name`` (false for a null list)."""
    return F.coalesce(F.array_contains(_c(labels), name), F.lit(False))


def replace_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value, exact replacement; other values (and null) are kept."""
    c = _c(c)
    if not mapping:
        return c
    out = None
    for old, new in mapping.items():
        out = (F.when(c == old, F.lit(new)) if out is None
               else out.when(c == old, F.lit(new)))
    return out.otherwise(c)


def nulls_first(c: Column | str) -> list[Column]:
    """Struct fields that order ``c`` ascending with nulls first."""
    c = _c(c)
    return [c.isNotNull(), c]


def nulls_last(c: Column | str) -> list[Column]:
    """Struct fields that order ``c`` ascending with nulls last."""
    c = _c(c)
    return [c.isNull(), c]
