SELECT row_number() OVER (ORDER BY age DESC)::INTEGER AS position, * EXCLUDE (age)
FROM {{snapshot}}
