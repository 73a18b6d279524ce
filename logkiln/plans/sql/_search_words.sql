-- The saved searches that have words, with those as `wanted`.
SELECT *, regexp_extract_all(lower(query_text), '[\p{L}\p{Nd}]+') AS wanted
FROM saved_searches WHERE len(wanted) > 0
