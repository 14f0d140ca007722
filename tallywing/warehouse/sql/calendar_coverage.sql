SELECT calendar.*, count(facts.plot_name) AS facts
FROM ({{warehouse/calendar}}) calendar
LEFT JOIN ({{warehouse/fact_observations}}) facts ON facts.date_key = calendar.date_key
GROUP BY ALL
