"""Brute-force DuckDB reference implementations of selected corpus queries. Used only in tests."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
            max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
        if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', original, NULL) AS refers_to
    FROM payloads
"""

SHINGLE_COMPONENTS = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(_ASCII_LOWER_SQL)} AS words FROM documents),
    words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
        FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place = 0 OR place + 3 <= n
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ),
    links AS (
        SELECT one, other FROM common c JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * c.n >= 90 * (a.n + b.n - c.n)
    ),
    reach(one, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT r.one, l.other FROM reach r JOIN links l ON l.one = r.other
    )
    SELECT doc_id, n AS n_shingles, (SELECT min(other) FROM reach WHERE one = doc_id) AS component_id,
        (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
    FROM sizes
"""

_FINITE_VECTORS_SQL = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

NEAREST_EMBEDDINGS = f"""
    WITH whole AS (SELECT vec_id, list_transform(vector, lambda x: floor(64 * x)) AS vector FROM ({_FINITE_VECTORS_SQL})),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 20
"""

EMBEDDING_COMPONENTS = f"""
    WITH RECURSIVE usable AS (FROM ({_FINITE_VECTORS_SQL}) WHERE len(list_filter(vector, lambda x: x <> 0)) > 0),
    links AS (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
    ),
    reach(one, other) AS (
        SELECT vec_id, vec_id FROM embeddings UNION SELECT r.one, l.other FROM reach r JOIN links l ON l.one = r.other
    )
    SELECT vec_id, n_links, component_id, vec_id = component_id AS kept FROM (
        SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
            (SELECT min(other) FROM reach WHERE one = vec_id) AS component_id
        FROM embeddings
    )
"""
