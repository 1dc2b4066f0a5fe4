SELECT * FROM $labelled_messages
QUALIFY row_number() OVER (PARTITION BY station, obs_day ORDER BY received_at DESC, message_id DESC) = 1
