SELECT DISTINCT timezone('UTC', posted_at) AS posted_at, timezone('Europe/Kyiv', posted_at) AS wall, text
FROM chat_messages
WHERE posted_at IS NOT NULL AND text IS NOT NULL
