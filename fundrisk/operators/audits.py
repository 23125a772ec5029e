"""Data-quality audits of the raw inputs and of rows the report drops or keeps silently.

Each audit aggregates before it joins: counts per file day, per key or per account-day are
computed first, so joins only ever see small, bounded tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrisk.config import ReportConfig
from fundrisk.functions import excluded, ieee_divide, kept_account, nan_to_null, z
from fundrisk.operators.accounts import balance_pnl_outer, is_zero_balance
from fundrisk.sources.tables import typed_balances, typed_pnl, typed_positions

K = ["trade_day", "pid"]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def zero_balance_account_days(fund_balances: DataFrame, account_pnl: DataFrame, valued: DataFrame) -> DataFrame:
    """Joined balance/P&L rows with a zero balance, and whether positions still count."""
    joined = balance_pnl_outer(fund_balances, account_pnl).filter(is_zero_balance(F.col("balance")))
    held = valued.select(*K).distinct().withColumn("has_positions", F.lit(True))
    return joined.join(held, K, "left").select(
        *K, "margin", "profit", "fee", F.coalesce("has_positions", F.lit(False)).alias("has_positions")
    )


def missing_balance_days(fund_balances: DataFrame, account_pnl: DataFrame, valued: DataFrame) -> DataFrame:
    """Account-days with positions or P&L but no balance row."""
    held = valued.select(*K).distinct().withColumn("has_positions", F.lit(True))
    pnl = account_pnl.select(*K, "profit", "fee").withColumn("has_pnl", F.lit(True))
    both = held.join(pnl, K, "full")
    missing = both.join(fund_balances.select(*K).distinct(), K, "left_anti")
    return missing.select(
        *K,
        F.coalesce("has_positions", F.lit(False)).alias("has_positions"),
        F.coalesce("has_pnl", F.lit(False)).alias("has_pnl"),
        "profit",
        "fee",
    )


def dir_spelling_audit(scanned_positions: DataFrame, valued: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Side spellings other than exactly ``Long`` / ``Short`` and what they carry."""
    odd = ~F.coalesce(F.col("dir").isin("Long", "Short"), F.lit(False))
    rows = (
        scanned_positions.filter(kept_account(F.col("pid"), cfg.excluded_substrings, null_is_error=True))
        .filter(odd)
        .groupBy("dir")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    vals = valued.filter(odd).groupBy("dir").agg(F.count(F.lit(1)).alias("valued_rows"), F.sum(z("value")).alias("value"))
    return rows.join(vals, rows["dir"].eqNullSafe(vals["dir"]), "left").select(
        rows["dir"],
        "rows",
        F.coalesce("valued_rows", F.lit(0)).cast("bigint").alias("valued_rows"),
        F.coalesce("value", F.lit(0.0)).alias("value"),
    )


def _count_by_day(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("trade_day").agg(F.count(F.lit(1)).alias(name))


def report_day_coverage(
    report_days: DataFrame,
    scans: dict[str, DataFrame],
    bars: DataFrame,
    valued: DataFrame,
    report: DataFrame,
) -> DataFrame:
    """Rows each feed, the bars and valuation supply per report day; report presence."""
    out = report_days.select("trade_day")
    counts = [
        _count_by_day(scans["positions"], "positions_rows"),
        _count_by_day(scans["balances"], "balances_rows"),
        _count_by_day(scans["daily_pnl"], "pnl_rows"),
        _count_by_day(bars, "bar_rows"),
        _count_by_day(valued, "valued_rows"),
    ]
    for c in counts:
        out = out.join(c, "trade_day", "left")
    in_report = report.select("trade_day").withColumn("in_report", F.lit(True))
    out = out.join(in_report, "trade_day", "left")
    names = ["positions_rows", "balances_rows", "pnl_rows", "bar_rows", "valued_rows"]
    return out.select(
        "trade_day",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names],
        F.coalesce("in_report", F.lit(False)).alias("in_report"),
    )


def unhedged_exposure_gap(account_days: DataFrame) -> DataFrame:
    """Per day and bucket: reported fund net beside fund long minus fund short."""
    buckets = [
        ("commodity", "commodity_long_value", "commodity_short_value", "commodity_net_value"),
        ("if", "if_long_value", "if_short_value", "if_value"),
        ("ih", "ih_long_value", "ih_short_value", "ih_value"),
        ("ic", "ic_long_value", "ic_short_value", "ic_value"),
    ]
    # Summed per day first, so that only days are split into buckets, not account-days.
    sums = []
    for bucket, long, short, net in buckets:
        one_sided = F.col(long).isNull() != F.col(short).isNull()
        sums += [F.sum(z(long)).alias(f"{bucket}_long"), F.sum(z(short)).alias(f"{bucket}_short"), F.sum(z(net)).alias(f"{bucket}_net"), F.count_if(one_sided).alias(f"{bucket}_one_sided")]
    days = account_days.filter(F.col("trade_day").isNotNull()).groupBy("trade_day").agg(*sums)
    parts = {"long": "fund_long", "short": "fund_short", "net": "reported_net", "one_sided": "one_sided_accounts"}
    rows = [F.struct(F.lit(b).alias("bucket"), *(F.col(f"{b}_{part}").alias(name) for part, name in parts.items())) for b, *_ in buckets]
    out = days.select("trade_day", F.inline(F.array(*rows)))
    out = out.withColumn("hedged_net", F.col("fund_long") - F.col("fund_short"))
    return out.select(
        "trade_day",
        "bucket",
        "fund_long",
        "fund_short",
        "reported_net",
        "hedged_net",
        (F.col("hedged_net") - F.col("reported_net")).alias("gap"),
        "one_sided_accounts",
    )


def margin_reconciliation(account_days: DataFrame) -> DataFrame:
    """Broker-reported margin against margin computed from valued positions."""
    sim, cm = F.col("stock_index_margin"), F.col("commodity_margin")
    computed = F.when(sim.isNotNull() | cm.isNotNull(), z(sim) + z(cm))
    rows = account_days.withColumn("computed", computed).filter(F.col("margin").isNotNull() | F.col("computed").isNotNull())
    return rows.select(
        *K,
        "margin",
        "computed",
        (F.col("margin") - F.col("computed")).alias("diff"),
        ieee_divide("computed", "margin").alias("ratio"),
    )


def equity_reconciliation(fund_balances: DataFrame, account_pnl: DataFrame) -> DataFrame:
    """Balance change per account-day not explained by that day's net profit."""
    bal = fund_balances.filter(F.col("balance").isNotNull()).groupBy(*K).agg(F.max("balance").alias("balance"))
    w = Window.partitionBy("pid").orderBy("trade_day")
    bal = bal.withColumn("prev_day", F.lag("trade_day").over(w)).withColumn("prev_balance", F.lag("balance").over(w))
    bal = bal.filter(F.col("prev_day").isNotNull())
    pnl = account_pnl.select(*K, (F.col("profit") - F.col("fee")).alias("_np"))
    rows = bal.join(pnl, K, "left").withColumn("net_profit", z("_np"))
    return rows.select(
        *K,
        "prev_day",
        "prev_balance",
        "balance",
        "net_profit",
        (F.col("balance") - F.col("prev_balance") - F.col("net_profit")).alias("flow"),
    )


def bar_gaps(trading_days: DataFrame, contracts: DataFrame, bars: DataFrame) -> DataFrame:
    """Contracts with missing or all-null-close bars on trading days while listed.

    Listed days are generated per contract with ``sequence(list_day, expire_day)`` and
    matched to trading days by an equi-join, so no contract is paired with every day.
    """
    last_bar = bars.agg(F.max("trade_day")).first()[0]
    days = trading_days.select("trade_day")
    if last_bar is not None:
        days = days.filter(F.col("trade_day") <= F.lit(last_bar))
    listed = (
        contracts.select(
            F.col("code").cast("string").alias("code"),
            F.explode(F.sequence("list_day", "expire_day")).alias("trade_day"),
        )
        .distinct()
        .join(days, "trade_day")
    )
    per_bar = bars.groupBy("trade_day", "code").agg(
        F.lit(True).alias("has_bar"), F.max(F.col("close").isNotNull()).alias("has_close")
    )
    rows = listed.join(per_bar, ["trade_day", "code"], "left")
    missing = F.col("has_bar").isNull()
    null_close = F.col("has_bar") & ~F.col("has_close")
    out = rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("listed_days"),
        F.count(F.when(missing, 1)).alias("missing_days"),
        F.count(F.when(null_close, 1)).alias("null_close_days"),
        F.min(F.when(missing, F.col("trade_day"))).alias("first_missing"),
    )
    return out.filter((F.col("missing_days") > 0) | (F.col("null_close_days") > 0))


def account_activity_spans(feed_days: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per account: active span, days covered by each feed, P&L after the last balance.

    ``feed_days`` has ``feed, pid, trade_day`` for every raw feed row.
    """
    per_day = (
        feed_days.filter(F.col("pid").isNotNull() & F.col("trade_day").isNotNull())
        .groupBy("pid", "trade_day")
        .agg(
            F.max(F.col("feed") == "balances").alias("b"),
            F.max(F.col("feed") == "positions").alias("p"),
            F.max(F.col("feed") == "daily_pnl").alias("l"),
        )
    )
    w = Window.partitionBy("pid")
    per_day = per_day.withColumn("_last_bal", F.max(F.when(F.col("b"), F.col("trade_day"))).over(w))
    after = F.col("l") & (F.col("_last_bal").isNull() | (F.col("trade_day") > F.col("_last_bal")))
    return per_day.groupBy("pid").agg(
        F.min("trade_day").alias("first_day"),
        F.max("trade_day").alias("last_day"),
        F.count(F.when(F.col("b"), 1)).alias("balance_days"),
        F.count(F.when(F.col("p"), 1)).alias("position_days"),
        F.count(F.when(F.col("l"), 1)).alias("pnl_days"),
        F.max("_last_bal").alias("last_balance_day"),
        F.count(F.when(after, 1)).alias("pnl_after_balance_days"),
    ).withColumn("excluded", excluded(F.col("pid"), cfg.excluded_substrings))


def late_rows_audit(feed_rows: DataFrame) -> DataFrame:
    """Rows and accounts per feed by delay between export file day and own trade day.

    ``feed_rows`` has ``feed, pid, trade_day, file_day`` for every raw feed row.
    """
    rows = feed_rows.filter(F.col("trade_day").isNotNull())
    return rows.groupBy("feed", F.datediff("file_day", "trade_day").cast("int").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("pid").alias("accounts")
    )


def off_calendar_rows(file_counts: DataFrame, report_tdates: DataFrame, session_tdates: DataFrame) -> DataFrame:
    """Feed rows in export files the report never reads, with why.

    ``file_counts`` has ``feed, file_tdate, rows``; the two day tables have ``tdate``.
    """
    off = file_counts.join(report_tdates.select(F.col("tdate").alias("file_tdate")), "file_tdate", "left_anti")
    session = session_tdates.select(F.col("tdate").alias("file_tdate")).distinct().withColumn("_session", F.lit(True))
    tagged = off.join(session, "file_tdate", "left")
    reason = F.when(F.col("_session"), F.lit("before_start")).otherwise(F.lit("not_trading_day"))
    return tagged.select("feed", "file_tdate", reason.alias("reason"), "rows")


def duplicate_rows_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows per raw table (null equals null, NaN NaN).

    Rows are counted by a SHA-256 digest of all their columns, so long texts are not shuffled.
    """
    parts = []
    for name, df in tables.items():
        # adding 0.0 makes both zeros one
        cells = [(F.col(c) + 0.0 if kind == "double" else F.col(c)).alias(c) for c, kind in df.dtypes]
        digest = F.sha2(F.to_json(F.struct(*cells), {"ignoreNullFields": "false"}), 256)
        groups = df.groupBy(digest.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(name).alias("table"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.col("distinct_rows").cast("bigint"),
            )
        )
    out = union_all(parts)
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def _key_issues(table: str, keyed: DataFrame, value: Column | None) -> DataFrame:
    """Repeated / case-variant / null-value issues for one lookup table.

    ``keyed`` has a string ``key``; ``value`` is the column whose null is an issue.
    """
    agg = [F.count(F.lit(1)).alias("rows")]
    if value is not None:
        agg.append(F.max(value.isNull()).alias("_has_null"))
    per_key = keyed.groupBy("key").agg(*agg)
    variants = per_key.groupBy(F.lower("key").alias("_lk")).agg(F.count(F.lit(1)).alias("_variants"))
    per_key = per_key.join(variants, F.lower(per_key["key"]) == variants["_lk"], "left")
    issues = [
        F.when(F.col("rows") > 1, F.lit("repeated")),
        F.when(F.col("_variants") > 1, F.lit("case_variant")),
    ]
    if value is not None:
        issues.append(F.when(F.col("_has_null"), F.lit("null_value")))
    exploded = per_key.select("key", "rows", F.explode(F.array(*issues)).alias("issue")).filter(F.col("issue").isNotNull())
    return exploded.select(F.lit(table).alias("table"), "key", "issue", F.col("rows").cast("bigint"))


def validate_lookup_tables(calendar: DataFrame, contracts: DataFrame, products: DataFrame) -> DataFrame:
    """Lookup-table defects that change report results."""
    cal_key = F.concat_ws("|", F.date_format("trade_day", "yyyy-MM-dd"), F.col("product"), F.col("exchange"))
    parts = [
        _key_issues("contracts", contracts.select(F.col("code").cast("string").alias("key"), nan_to_null(F.col("multiple")).alias("v")), F.col("v")),
        _key_issues("products", products.select(F.col("product").cast("string").alias("key"), nan_to_null(F.col("margin_ratio")).alias("v")), F.col("v")),
        _key_issues("trade_calendar", calendar.select(cal_key.alias("key")), None),
    ]
    return union_all(parts)


def tagged_rows(feed: str, raw: DataFrame, known_codes: DataFrame) -> DataFrame:
    """The raw rows with all columns as they came, and the ``reason`` of ``quarantine_reason``."""
    typed = {"positions": typed_positions, "balances": typed_balances, "daily_pnl": typed_pnl}[feed]
    kept = typed(raw.withColumn("_raw", F.struct(*raw.columns)), ("_raw",), False)
    return quarantine_reason(feed, kept, known_codes).select("_raw.*", "reason")


def quarantine_reason(feed: str, rows: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Tag each raw selected row with the first rule it breaks, or ``ok``.

    ``rows`` carries the typed columns (day parsed leniently: unparseable is null).
    """
    reason = F.when(F.col("pid").isNull(), F.lit("null_pid")).when(F.col("trade_day").isNull(), F.lit("bad_day"))
    if feed == "positions":
        rows = rows.join(known_codes.withColumn("_known", F.lit(True)), "code", "left")
        reason = (
            reason.when(~F.coalesce(F.col("dir").isin("Long", "Short"), F.lit(False)), F.lit("bad_dir"))
            .when(F.col("_known").isNull(), F.lit("unknown_code"))
            .when(F.col("prev_pos").isNull() | F.col("cur_pos").isNull(), F.lit("null_lots"))
        )
    elif feed == "balances":
        reason = reason.when(F.col("balance").isNull(), F.lit("null_balance"))
    else:
        reason = reason.when(F.col("profit").isNull(), F.lit("null_profit"))
    out = rows.withColumn("reason", reason.otherwise(F.lit("ok")))
    return out.drop("_known") if feed == "positions" else out

