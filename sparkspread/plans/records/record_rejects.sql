SELECT record_id, kind, reason, if(reason = 'bad_label', label, NULL) AS bad_label
FROM {{judged_records}}
WHERE reason IS NOT NULL
