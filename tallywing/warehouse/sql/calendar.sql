SELECT strftime(day, '%Y%m%d')::INT AS date_key,
       day::DATE AS date_value,
       year(day)::INT AS calendar_year,
       month(day)::INT AS calendar_month,
       monthname(day) AS month_name,
       quarter(day)::INT AS calendar_quarter,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(day) % 12 // 3 + 1] AS season,
       dayname(day) AS day_of_week
FROM generate_series(DATE '2015-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day)
