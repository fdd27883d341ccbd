SELECT posted_at, text, length(text)::INT AS text_length FROM distinct_messages
