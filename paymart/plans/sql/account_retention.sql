-- Accounts by the week of their first completed payment, and how many pay in each later week.
WITH a AS (
    SELECT DISTINCT account_number_from AS account, CAST(date_trunc('week', date_update) AS DATE) AS week FROM ({eligible_payments})
),
c AS (SELECT account, min(week) AS cohort_week FROM a GROUP BY account),
s AS (SELECT cohort_week, count(*) AS cohort_accounts FROM c GROUP BY cohort_week),
w AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM a)
SELECT s.cohort_week, CAST((w.week - s.cohort_week) / 7 AS INTEGER) AS weeks_later, s.cohort_accounts,
       (SELECT count(*) FROM a JOIN c USING (account) WHERE c.cohort_week = s.cohort_week AND a.week = w.week) AS active_accounts
FROM s JOIN w ON w.week >= s.cohort_week
