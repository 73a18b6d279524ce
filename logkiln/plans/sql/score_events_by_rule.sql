WITH unscored AS {{decoded}}
SELECT record_id, event_id, score AS ai_score, category AS ai_category FROM {{by_rule}}
