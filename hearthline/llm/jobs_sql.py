"""Brute-force DuckDB reference queries for the corpus job columns that SQL can express."""

_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), {_TO_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM items WHERE len(words) > 0
), stretches AS (
    SELECT row_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS listed
    FROM (SELECT row_id, item_id, unnest(range(start, start + size)) AS place
          FROM stretches JOIN windows USING (phrase))
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_id)
"""

URL_VERDICTS = rf"""
WITH parsed AS (
    SELECT page_id, translate(part.host, {_TO_LOWER}) AS host, part.path AS path,
           translate(part.host || part.path || part.query, {_TO_LOWER}) AS address
    FROM (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)',
                                         ['host', 'path', 'query']) AS part FROM pages)
), sites (domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), unwanted (pattern, expression) AS (
    VALUES ('/ads/', '/ads/'), ('/wp-admin/', '/wp-admin/'),
           ('?*^sessionid=', '(?s)\?.*[^a-z0-9]sessionid=')
    UNION ALL SELECT '^' || word || '^', '(^|[^a-z0-9])' || word || '([^a-z0-9]|$)'
    FROM unnest(['adserver', 'casino', 'porn', 'xxx']) AS listed (word)
    UNION ALL SELECT page || '^', regexp_escape(page) || '([^a-z0-9]|$)'
    FROM unnest(['/wp-login.php', '/login', '/cart', '/checkout']) AS listed (page)
    UNION ALL SELECT ending || '|', regexp_escape(ending) || '$'
    FROM unnest(['.exe', '.apk', '.zip']) AS listed (ending)
), judged AS (
    SELECT *,
        (SELECT arg_max(struct_pack(rule := domain || prefix, verdict), length(domain || prefix))
         FROM sites
         WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS site,
        (SELECT arg_max(pattern, (length(pattern), pattern))
         FROM unwanted WHERE regexp_matches(address, expression)) AS other
    FROM parsed
)
SELECT page_id, host, path, site.rule AS rule,
       coalesce(site.verdict, if(other IS NOT NULL OR host = '', 'block', 'allow')) AS verdict,
       coalesce('||' || site.rule, other) AS pattern
FROM judged
"""

EXACT_LICENSE_NOTICES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS} AS words FROM documents
), notices (phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
           (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), found AS (
    SELECT row_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM (SELECT row_id, label, unnest([i FOR i IN range(len(words))
                                        IF words[i + 1:i + len(phrase)] = phrase]) AS place
          FROM docs JOIN notices ON list_has_all(words, phrase))
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM docs LEFT JOIN found USING (row_id)
"""

QUALITY_VERDICTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10))
            IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ')
                   FOR i IN range(1, len(words) - 6)]) AS phrase
    FROM docs
), repeats AS (
    SELECT row_id, count(DISTINCT place) AS n_places
    FROM (SELECT row_id, unnest(range(start, start + 8)) AS place
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1))
    GROUP BY row_id
), measured AS (
    SELECT *, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_places, 0) AS n_repeat_words
    FROM docs LEFT JOIN repeats USING (row_id)
), judged AS (
    SELECT *, map_entries(MAP {
        'too_short': n_words < 20,
        'repeated_words': 100 * n_repeat_words > 30 * n_words,
        'too_long': n_words > 100000,
        'odd_word_length': word_chars NOT BETWEEN 3 * n_words AND 12 * n_words,
        'many_symbols': 10 * n_symbols > n_words,
        'repeated_lines': 100 * n_dup_lines > 30 * len(lines),
        'few_letters': 5 * len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) > n_words,
        'shouting': 2 * len(regexp_extract_all(body, '\p{Lu}')) > word_chars,
        'bullet_list': 10 * len([l FOR l IN lines
                                 IF regexp_matches(l, '^[\s\v]*[-*•][\s\v]')]) > 9 * len(lines),
        'cut_off_lines': 10 * len([l FOR l IN lines
                                   IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')]) > 3 * len(lines)
    }) AS rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       rules[1].value OR rules[2].value AS base_failed,
       NOT list_bool_or([r.value FOR r IN rules]) AS kept, 'v2' AS policy,
       list_sum([rules[i + 1].value::INT << i FOR i IN range(len(rules))])::BIGINT AS failed_bits,
       coalesce(array_to_string(list_sort([r.key FOR r IN rules IF r.value]), ','), '')
           AS failed_rules
FROM judged
"""
