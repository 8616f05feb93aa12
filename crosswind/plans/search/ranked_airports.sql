-- uses: classify_airport_input, build_airport_list
-- Scores every text against every town. DuckDB's levenshtein counts bytes, so each other character of the towns
-- is first replaced by a capital or control character, and those that no town has by one more.
WITH strings AS (
    SELECT DISTINCT 'text' AS side, text AS string FROM classify_airport_input WHERE text IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'town', lower(municipality) FROM build_airport_list WHERE municipality <> ''
), wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(string, '[^\x00-\x7f]')) AS letter FROM strings WHERE side = 'town')
), narrow AS MATERIALIZED (
    SELECT side, string,
        array_to_string(list_transform(range(65, 91) || range(14, 32), lambda code: chr(code::INT)), '') AS spare,
        regexp_replace(translate(string, letters, spare), '[^\x00-\x7f]', chr(1), 'g') AS plain,
        regexp_replace(translate(
            coalesce(array_to_string(list_sort(list_filter(string_split(string, ' '), lambda word: word <> '')), ' '), ''),
            letters, spare), '[^\x00-\x7f]', chr(1), 'g') AS sorted
    FROM strings, wide
), pairs AS (
    SELECT q.string AS text, t.string AS town, q.sorted AS text_sorted, t.sorted AS town_sorted,
        CASE WHEN strlen(q.plain) <= strlen(t.plain) THEN q.plain ELSE t.plain END AS shorter,
        CASE WHEN strlen(q.plain) <= strlen(t.plain) THEN t.plain ELSE q.plain END AS longer
    FROM narrow q JOIN narrow t ON q.side = 'text' AND t.side = 'town'
), scored AS (
    SELECT text, town, round(greatest(
        100 * (1 - levenshtein(shorter, longer) / strlen(longer)),
        95 * (1 - levenshtein(text_sorted, town_sorted) / greatest(strlen(text_sorted), strlen(town_sorted))),
        90 * (1 - list_min(list_transform(
            range(strlen(longer) - strlen(shorter) + 1),
            lambda skip: levenshtein(shorter, substr(longer, skip + 1, strlen(shorter))))) / strlen(shorter))
    ), 6) AS score
    FROM pairs
)
SELECT text, a.*, score, (row_number() OVER (PARTITION BY text ORDER BY score DESC, iata_code, ident))::INT AS rank
FROM scored JOIN build_airport_list a ON lower(municipality) = town
QUALIFY rank <= 25
