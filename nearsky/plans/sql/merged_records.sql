WITH versions AS (SELECT * FROM $daily_records UNION ALL BY NAME SELECT * FROM $newest_messages)
SELECT *, CASE WHEN message_id IS NULL THEN 'kept'
               WHEN count(*) OVER (PARTITION BY station, obs_day) = 2 THEN 'updated' ELSE 'inserted' END AS merge_action
FROM versions
QUALIFY row_number() OVER (PARTITION BY station, obs_day ORDER BY message_id NULLS LAST) = 1
