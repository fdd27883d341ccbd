-- The cleaning steps one after the other. The class [\t-\r\x{85}\pZ] is Unicode's white space.
WITH steps AS (
    SELECT *,
        regexp_replace(lower(text), '(https?://|www\.)[^\t-\r\x{85}\pZ]+', '', 'g') AS no_links,
        regexp_replace(no_links, '@[\pL\pN_]+', '', 'g') AS no_mentions,
        regexp_replace(no_mentions, '[^\pL\pN_\t-\r\x{85}\pZ]', '', 'g') AS no_symbols,
        regexp_replace(replace(no_symbols, '_', ' '), '\p{Nd}', '', 'g') AS no_digits,
        (SELECT coalesce(list(word), []) FROM lexicon WHERE kind = 'chat_stop') AS stop_words
    FROM distinct_messages
)
SELECT posted_at, wall, text, list_filter(regexp_split_to_array(no_digits, '[\t-\r\x{85}\pZ]+'),
    lambda word: length(word) > 2 AND NOT list_contains(stop_words, word)) AS words
FROM steps
