-- Every step of every order of the five text filters, per language.
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), firsts AS (
    SELECT text, min(doc_id) AS first_id FROM words GROUP BY text
), known AS (
    SELECT doc_id, max(quality = 1) AS good, max(toxic = 1) AS toxic FROM labels GROUP BY doc_id
), failures AS (
    SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
           MAP {'A': len(words) < 100,
                'B': 100 * len(list_distinct(words)) < 80 * len(words),
                'C': 100 * length(regexp_replace(words.text, '[^A-Z]', '', 'g')) > 10 * length(words.text),
                'D': regexp_matches(words.text, '[#$%&*|]'),
                'E': coalesce(doc_id > first_id, false)} AS fails
    FROM words JOIN firsts USING (text) LEFT JOIN known USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), permutations AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a JOIN letters b ON b.f <> a.f JOIN letters c ON c.f NOT IN (a.f, b.f)
    JOIN letters d ON d.f NOT IN (a.f, b.f, c.f) JOIN letters e ON e.f NOT IN (a.f, b.f, c.f, d.f)
), patterns AS (
    SELECT part, good, toxic, fails, count(*) AS n,
           len(list_filter(map_values(fails), lambda x: x)) AS n_failed
    FROM failures GROUP BY ALL
), steps AS (
    SELECT part, filter_order, step, n, good, toxic, n_failed,
           fails[substr(filter_order, step::INT, 1)] AS fails_it,
           coalesce(list_bool_or(list_transform(range(1, step), lambda i: fails[substr(filter_order, i::INT, 1)])), false) AS gone
    FROM patterns, permutations, range(1, 6) r(step)
), sums AS (
    SELECT part, filter_order, step::INT AS step,
           coalesce(sum(n) FILTER (NOT gone AND NOT fails_it), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (NOT gone AND fails_it), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (gone AND fails_it), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (fails_it AND n_failed = 1), 0)::BIGINT AS unique_fails,
           coalesce(sum(n) FILTER (NOT gone AND fails_it AND good), 0)::BIGINT AS good_lost,
           coalesce(sum(n) FILTER (NOT gone AND fails_it AND toxic), 0)::BIGINT AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, substr(filter_order, step, 1)))::BIGINT AS shapley FROM sums
