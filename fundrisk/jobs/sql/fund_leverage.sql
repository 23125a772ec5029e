-- Continues report_stages.sql.
SELECT trade_day, gross_exposure, net_exposure, gross_exposure / balance AS gross_leverage, net_exposure / balance AS net_leverage
FROM (SELECT trade_day, balance,
             commodity_nn_value + if_long_value + if_short_value + ih_long_value + ih_short_value + ic_long_value + ic_short_value AS gross_exposure,
             commodity_net_value + if_value + ih_value + ic_value AS net_exposure
      FROM report) x
