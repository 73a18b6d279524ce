SELECT age::INTEGER AS position, * EXCLUDE (age) FROM {{hot_by_age}} WHERE age <= 1000
