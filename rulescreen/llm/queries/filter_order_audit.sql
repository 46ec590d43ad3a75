WITH worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM worded
), kinds AS (
    SELECT part, string_split(failed, '') AS letters, count(*) AS size,
        count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM failures LEFT JOIN labels USING (doc_id) GROUP BY part, letters
), orders AS (
    SELECT ['ABCDE'[number // place % 5 + 1] FOR place IN [1, 5, 25, 125, 625]] AS spelled
    FROM range(3125) AS numbers(number) WHERE list_unique(spelled) = 5
), outcomes AS (
    SELECT kinds.*, array_to_string(spelled, '') AS filter_order, step::INT AS step, spelled[step] AS letter,
        list_contains(letters, letter) AS fails, list_has_any(letters, spelled[:step - 1]) AS is_gone
    FROM kinds, orders, range(1, 6) AS steps(step)
), counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(fails OR is_gone, 0, size))::BIGINT AS kept,
        sum(if(fails AND NOT is_gone, size, 0))::BIGINT AS removed,
        sum(if(fails AND is_gone, size, 0))::BIGINT AS redundant,
        sum(if(letters = [letter], size, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT is_gone, good, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT is_gone, toxic, 0))::BIGINT AS toxic_lost
    FROM outcomes GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
