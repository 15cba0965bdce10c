"""DuckDB reference queries that tests compare with job output. They read views named after the input tables."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, shingle
    FROM (
        SELECT row_no, place, n, string_agg(word, ' ') OVER next_five AS shingle
        FROM (SELECT row_no, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words)
        WINDOW next_five AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    )
    WHERE place <= greatest(n - 4, 1)
), sets AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS size FROM words LEFT JOIN shingles USING (row_no) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        WHERE a.row_no <> b.row_no
        GROUP BY ALL
    )
    JOIN sets a ON a.row_no = one
    JOIN sets b ON b.row_no = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reach AS (
    SELECT row_no, doc_id AS reached FROM sets
    UNION
    SELECT one, reached FROM links JOIN reach ON reach.row_no = other
)
SELECT
    doc_id,
    size AS n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.row_no = sets.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE one = sets.row_no) AS n_links
FROM sets
"""

SPELLING_VARIANTS = rf"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[a-z\xC0-\xFF]+')) AS word FROM documents)
    WHERE length(word) >= 5
    GROUP BY word
    HAVING n >= 3
), shortened AS MATERIALIZED (
    SELECT word, place, word[: place - 1] || word[place + 1 :] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION
    SELECT word, rest FROM shortened
    UNION
    SELECT rest, word FROM shortened
), neighbours AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM near JOIN words ON words.word = other
    GROUP BY near.word
), formed AS MATERIALIZED (
    SELECT word, if(best_n >= 2 * n, best, NULL) AS form, n, n_near, if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)
), rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL
    SELECT formed.word, root FROM formed JOIN rooted ON rooted.word = form
)
SELECT word, form, root, n, coalesce(n_near, 0) AS n_near, form_n FROM formed JOIN rooted USING (word)
"""

_ASSIGN_CENTROIDS = """
    SELECT vec_id, part, first(entry ORDER BY distance, entry) AS entry, min(distance) AS distance
    FROM (
        SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
        FROM components JOIN {codebooks} USING (part, place)
        GROUP BY ALL
    )
    GROUP BY ALL
"""

_UPDATE_CENTROIDS = f"""
    SELECT part, entry, place, coalesce(mean, y) AS y
    FROM {{codebooks}} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN ({_ASSIGN_CENTROIDS}) USING (vec_id, part)
        GROUP BY ALL
    ) USING (part, entry, place)
"""

EMBEDDING_CODES = f"""
WITH kept AS MATERIALIZED (
    SELECT vec_id, embedding, label, row_number() OVER (ORDER BY vec_id) - 1 AS entry
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, place // width AS part, place, floor(256 * component::DOUBLE)::BIGINT AS x
    FROM (
        SELECT
            vec_id,
            len(embedding) // 16 AS width,
            unnest(embedding) AS component,
            generate_subscripts(embedding, 1) - 1 AS place
        FROM kept
    )
), started AS MATERIALIZED (
    SELECT part, entry, place, x AS y FROM components JOIN kept USING (vec_id) WHERE entry < 64
), moved_once AS MATERIALIZED ({_UPDATE_CENTROIDS.format(codebooks="started")}
), moved_twice AS MATERIALIZED ({_UPDATE_CENTROIDS.format(codebooks="moved_once")}
), encoded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM ({_ASSIGN_CENTROIDS.format(codebooks="moved_twice")})
    GROUP BY vec_id
)
SELECT
    vec_id,
    code,
    error,
    (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(y::VARCHAR, ',' ORDER BY part, entry, place)) FROM moved_twice) AS codebooks_sha256
FROM encoded JOIN kept USING (vec_id)
"""
