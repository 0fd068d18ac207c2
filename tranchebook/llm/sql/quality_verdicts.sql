WITH split AS (
    SELECT
        doc_id,
        nullif(regexp_extract(
            regexp_replace(lower(trim(source)), '^([a-z][a-z0-9+.-]*://([^/@]*@)?)?(www\.)?', ''),
            '^[^/:?#]*'
        ), '') AS host,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS words
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
),
repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY doc_id
),
checked AS (
    SELECT
        doc_id,
        host,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        concat_ws(
            ',',
            CASE WHEN n_words < 10 THEN 'too_short' END,
            CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repeated_words' END,
            CASE WHEN 100 * n_symbols > 10 * n_words THEN 'many_symbols' END,
            CASE WHEN 100 * n_dup_lines > 50 * len(lines) THEN 'repeated_lines' END
        ) AS failed_rules
    FROM split LEFT JOIN covered USING (doc_id)
),
hosts AS (
    SELECT host, count(*) AS n_docs, count(*) FILTER (failed_rules <> '') AS n_failed
    FROM checked
    WHERE host IS NOT NULL
    GROUP BY host
),
moments AS (
    SELECT
        *,
        avg(n_failed / n_docs) OVER () AS mean,
        coalesce(var_samp(n_failed / n_docs) OVER (), 0) AS variance,
        avg(1 / n_docs) OVER () AS noise_share
    FROM hosts
),
shrunk AS (
    SELECT
        host,
        variance - mean * (1 - mean) * noise_share AS excess,
        least(greatest(if(excess > 0, (mean * (1 - mean) - variance) / excess, 1000), 2), 1000)
            AS strength,
        (n_failed + mean * strength) / (n_docs + strength) AS host_failure_rate
    FROM moments
)
SELECT
    doc_id,
    n_words,
    word_chars,
    n_symbols,
    n_dup_lines,
    n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    failed_rules = '' AND coalesce(host_failure_rate <= 0.5, true) AS kept,
    failed_rules,
    host,
    host_failure_rate,
    coalesce(host_failure_rate > 0.5, false) AS host_blocked
FROM checked LEFT JOIN shrunk USING (host)
