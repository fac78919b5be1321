-- fx_rates after upserting the rows of the enclosing statement's CTE inc.
SELECT r.currency_code, r.currency_code_with, r.date_update,
       CASE WHEN i.currency_code IS NULL THEN r.currency_with_div ELSE i.currency_with_div END AS currency_with_div
FROM fx_rates r LEFT JOIN inc i
  ON r.date_update = i.date_update AND r.currency_code = i.currency_code AND r.currency_code_with = i.currency_code_with
UNION ALL
SELECT i.currency_code, i.currency_code_with, i.date_update, i.currency_with_div
FROM inc i
WHERE NOT EXISTS (SELECT 1 FROM fx_rates r WHERE r.date_update = i.date_update AND r.currency_code = i.currency_code
                  AND r.currency_code_with = i.currency_code_with)
