-- The last decided label of each event id.
SELECT event_id, label AS verdict FROM event_labels WHERE label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY labelled_at DESC, label_id DESC) = 1
