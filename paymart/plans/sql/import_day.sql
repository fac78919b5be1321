-- What loading 2022-10-20 does to each staging table: lines in scope, rejects,
-- increment rows, and how many increment keys are new, changed or unchanged.
WITH pc AS ({conformed_payment_feed}),
ps AS (SELECT * FROM pc WHERE business_day = DATE '2022-10-20' OR business_day IS NULL),
pinc AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt
    FROM ps WHERE len(reasons) = 0 AND business_day = DATE '2022-10-20'
),
pcls AS (
    SELECT i.operation_id, i.transaction_dt, count(p.operation_id) AS n,
           coalesce(bool_or(p.account_number_from <> i.account_number_from OR p.account_number_to <> i.account_number_to
                    OR p.currency_code <> i.currency_code OR p.country <> i.country OR p.status <> i.status
                    OR p.transaction_type <> i.transaction_type OR p.amount <> i.amount), false) AS d
    FROM pinc i LEFT JOIN payments p ON p.operation_id = i.operation_id AND p.transaction_dt = i.transaction_dt
    GROUP BY i.operation_id, i.transaction_dt
),
rc AS ({conformed_rate_feed}),
rs AS (SELECT * FROM rc WHERE date_update = DATE '2022-10-20' OR date_update IS NULL),
rinc AS (
    SELECT DISTINCT currency_code, currency_code_with, date_update, currency_with_div
    FROM rs WHERE len(reasons) = 0 AND date_update = DATE '2022-10-20'
),
rcls AS (
    SELECT i.date_update, i.currency_code, i.currency_code_with, count(r.currency_code) AS n,
           coalesce(bool_or(r.currency_with_div <> i.currency_with_div), false) AS d
    FROM rinc i LEFT JOIN fx_rates r
      ON r.date_update = i.date_update AND r.currency_code = i.currency_code AND r.currency_code_with = i.currency_code_with
    GROUP BY i.date_update, i.currency_code, i.currency_code_with
)
SELECT 'payments' AS table_name,
       CAST((SELECT count(*) FROM ps) AS BIGINT) AS lines_in_scope,
       CAST((SELECT count(*) FROM ps WHERE len(reasons) > 0) AS BIGINT) AS rejected,
       CAST((SELECT count(*) FROM pinc) AS BIGINT) AS increment_rows,
       CAST((SELECT count(*) FROM pcls WHERE n = 0) AS BIGINT) AS inserted,
       CAST((SELECT count(*) FROM pcls WHERE n > 0 AND d) AS BIGINT) AS updated,
       CAST((SELECT count(*) FROM pcls WHERE n > 0 AND NOT d) AS BIGINT) AS unchanged
UNION ALL
SELECT 'fx_rates',
       CAST((SELECT count(*) FROM rs) AS BIGINT),
       CAST((SELECT count(*) FROM rs WHERE len(reasons) > 0) AS BIGINT),
       CAST((SELECT count(*) FROM rinc) AS BIGINT),
       CAST((SELECT count(*) FROM rcls WHERE n = 0) AS BIGINT),
       CAST((SELECT count(*) FROM rcls WHERE n > 0 AND d) AS BIGINT),
       CAST((SELECT count(*) FROM rcls WHERE n > 0 AND NOT d) AS BIGINT)
