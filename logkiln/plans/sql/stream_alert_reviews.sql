SELECT * FROM {{alert_outcomes}}
