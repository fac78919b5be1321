-- Distinct rates against base currency 420 on 2022-10-20.
SELECT DISTINCT date_update, currency_code_with, currency_with_div
FROM fx_rates WHERE currency_code = 420 AND date_update = DATE '2022-10-20'
