-- Eligible stored transactions of 2022-10-20.
SELECT * FROM ({eligible_payments}) WHERE date_update = DATE '2022-10-20'
