"""Reference SQL (DuckDB dialect) stating what each job returns, one file per job.

The queries run over the raw tables registered as views under their own names
(``trade_calendar``, ``contracts``, ``products``, ``daily_bars``, ``positions``, ``balances``,
``daily_pnl``). They are written directly from the report's rules, without the Spark code's
single-pass rewrites, and serve as independent checks. Most of them continue the common table
expressions of ``report_stages.sql``.
"""

from __future__ import annotations

from importlib import resources

STAGES = "report_stages.sql"


def complete(sql: str) -> str:
    """``sql`` with the report's stages before it, if its first line asks for them."""
    if not sql.startswith(f"-- Continues {STAGES}"):
        return sql
    return resources.files(__name__).joinpath(STAGES).read_text() + sql


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every job with a reference query."""
    files = [f for f in resources.files(__name__).iterdir() if f.name.endswith(".sql") and f.name != STAGES]
    return {f.name.removesuffix(".sql"): complete(f.read_text()) for f in files}
