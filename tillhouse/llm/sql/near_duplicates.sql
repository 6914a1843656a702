WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, word_count,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS word_count, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM windows WHERE place <= greatest(word_count - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id AS src, other.doc_id AS dst
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY src, dst, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON member = src
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
