-- Stored mart against a fresh computation, per day and currency.
WITH f AS ({daily_metrics_all_days}),
j AS (
    SELECT coalesce(m.date_update, f.date_update) AS date_update, coalesce(m.currency_from, f.currency_from) AS currency_from,
           m.date_update IS NOT NULL AS s, f.date_update IS NOT NULL AS fr,
           m.amount_total <> f.amount_total AS d1, m.avg_transactions_per_account <> f.avg_transactions_per_account AS d2,
           m.cnt_accounts_make_transactions <> f.cnt_accounts_make_transactions AS d3, m.cnt_transactions <> f.cnt_transactions AS d4
    FROM mart_metrics m FULL OUTER JOIN f ON m.date_update = f.date_update AND m.currency_from = f.currency_from
),
k AS (
    SELECT date_update, currency_from, bool_or(s) AS s, bool_or(fr) AS fr,
           bool_or(coalesce(d1, false)) AS d1, bool_or(coalesce(d2, false)) AS d2,
           bool_or(coalesce(d3, false)) AS d3, bool_or(coalesce(d4, false)) AS d4
    FROM j GROUP BY ALL
)
SELECT date_update, currency_from,
       CASE WHEN NOT s THEN 'missing' WHEN NOT fr THEN 'stale' WHEN d1 OR d2 OR d3 OR d4 THEN 'differs' ELSE 'match' END AS status,
       list_filter([CASE WHEN d1 THEN 'amount_total' END, CASE WHEN d2 THEN 'avg_transactions_per_account' END,
                    CASE WHEN d3 THEN 'cnt_accounts_make_transactions' END, CASE WHEN d4 THEN 'cnt_transactions' END],
                   lambda x: x IS NOT NULL) AS differing_columns
FROM k
