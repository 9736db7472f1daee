-- The days that the demand forecast covers, with what was really sold.
SELECT category, item_day AS forecast_date, coalesce(units, 0) AS actual_units
FROM (
    SELECT category, DATE '2026-04-13' + unnest(range(14))::INTEGER AS item_day
    FROM (SELECT DISTINCT category FROM daily_category_units WHERE item_day <= DATE '2026-04-12')
)
LEFT JOIN daily_category_units USING (category, item_day)
