SELECT message_id, channel, timezone('UTC', posted_at) AS posted_at, nullif(text, '') AS text
FROM chat_messages
WHERE posted_at BETWEEN TIMESTAMPTZ '2022-02-24 00:00:00+00' AND (SELECT max(received_at) FROM chat_messages)
