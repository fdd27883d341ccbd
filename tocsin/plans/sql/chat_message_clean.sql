SELECT posted_at, text, coalesce(array_to_string(words, ' '), '') AS clean_text,
    -- Word stems that announce an air threat.
    regexp_matches(clean_text,
        'пуск|виліт|баліст|мопед|шахед|ракет|укриття|увага|зліт|міг|кінжал|бпла|загроз')::INT AS has_threat,
    length(text)::INT AS text_length
FROM message_words
