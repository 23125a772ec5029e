-- Continues report_stages.sql.
SELECT trade_day, bucket, fund_long, fund_short, reported_net, fund_long - fund_short AS hedged_net,
       (fund_long - fund_short) - reported_net AS gap, one_sided_accounts
FROM (
    SELECT trade_day, bucket, sum(COALESCE(lo, 0)) AS fund_long, sum(COALESCE(sh, 0)) AS fund_short,
           sum(COALESCE(nt, 0)) AS reported_net,
           count(*) FILTER (WHERE (lo IS NULL) <> (sh IS NULL)) AS one_sided_accounts
    FROM (
        SELECT trade_day, 'commodity' AS bucket, commodity_long_value AS lo, commodity_short_value AS sh, commodity_net_value AS nt FROM account_daily
        UNION ALL SELECT trade_day, 'if', if_long_value, if_short_value, if_value FROM account_daily
        UNION ALL SELECT trade_day, 'ih', ih_long_value, ih_short_value, ih_value FROM account_daily
        UNION ALL SELECT trade_day, 'ic', ic_long_value, ic_short_value, ic_value FROM account_daily
    ) s
    WHERE trade_day IS NOT NULL
    GROUP BY trade_day, bucket
) g
