WITH texts AS (
    SELECT DISTINCT coalesce(text, '') AS body FROM documents
), parts AS (
    SELECT
        body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), windows AS (
    SELECT md5(body) AS digest, unnest(range(1, len(words) - 1)) AS place,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM parts
), repeated AS (
    SELECT digest, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY digest, phrase) > 1), range(3) AS steps(step)
    GROUP BY digest
), measures AS (
    SELECT
        body,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) AS n_letterless_words,
        len([word FOR word IN regexp_extract_all(lower(body), '\pL+') IF word IN (
            'asshole', 'bastard', 'bitch', 'clown', 'cretin', 'disgusting', 'dumbass', 'idiot',
            'idiots', 'imbecile', 'jerk', 'loser', 'losers', 'moron', 'morons', 'pathetic', 'scum',
            'scumbag', 'stupid', 'trash', 'worthless')]) AS n_insults
    FROM parts LEFT JOIN repeated ON digest = md5(body)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 12 * n_words
        AND 10 * n_symbols <= n_words
        AND 2 * n_dup_lines <= n_lines
        AND 5 * n_letterless_words <= n_words
        AND (n_insults < 2 OR 100 * n_insults < n_words) AS kept
FROM documents JOIN measures ON body = coalesce(text, '')
