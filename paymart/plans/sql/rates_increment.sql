-- Distinct valid conformed rate rows of 2022-10-28.
SELECT DISTINCT currency_code, currency_code_with, date_update, currency_with_div
FROM ({conformed_rate_feed}) WHERE len(reasons) = 0 AND date_update = DATE '2022-10-28'
