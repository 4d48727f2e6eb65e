-- needs: adjusted_prices
-- Distinct dates with a valid price, numbered from 1 in date order.
SELECT date, row_number() OVER (ORDER BY date) AS day_index
FROM (SELECT DISTINCT date FROM adjusted_prices)
