"""Account and contract predicates: exclusion of internal accounts, product of a code."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def excluded(pid: Column, substrings: Sequence[str]) -> Column:
    """True when the account id contains any of the substrings (case-sensitive).

    Null in, null out; callers decide whether a null id is an error or is kept.
    """
    if not substrings:
        return F.when(pid.isNotNull(), F.lit(False))
    return reduce(lambda a, b: a | b, [pid.contains(s) for s in substrings])


def kept_account(pid: Column, substrings: Sequence[str], null_is_error: bool) -> Column:
    """Filter predicate keeping the fund's own accounts.

    With ``null_is_error`` a null id raises (positions and balances must name an
    account); otherwise a null id passes and is dropped later by grouping (P&L lines).
    """
    hit = excluded(pid, substrings)
    if null_is_error:
        return F.when(pid.isNull(), F.raise_error(F.lit("null pid in an account feed"))).otherwise(~hit)
    return ~F.coalesce(hit, F.lit(False))


def product_of(code: Column, strict: bool = True) -> Column:
    """Product family of a contract code: its first run of ASCII letters, case kept.

    ``IF1806`` gives ``IF``, which is not ``if``. With ``strict`` a code without letters
    (or a null code) raises; otherwise it gives the empty string or null.
    """
    letters = F.regexp_extract(code, "[a-zA-Z]+", 0)
    if not strict:
        return letters
    return F.when(
        code.isNull() | (letters == ""),
        F.raise_error(F.concat(F.lit("contract code without letters: "), F.coalesce(code, F.lit("NULL")))),
    ).otherwise(letters)


def in_set(c: Column, values: Sequence[str]) -> Column:
    """Exact, case-sensitive membership; null when ``c`` is null."""
    if not values:
        return F.when(c.isNotNull(), F.lit(False))
    return c.isin(list(values))
