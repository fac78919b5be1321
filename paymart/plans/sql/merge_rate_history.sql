-- fx_rates after loading every valid line of the rate history.
WITH inc AS (
    SELECT DISTINCT currency_code, currency_code_with, date_update, currency_with_div
    FROM ({conformed_rate_feed}) WHERE len(reasons) = 0
)
{upserted_rates}
