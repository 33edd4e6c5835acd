"""DuckDB reference queries over the input tables, for corpus jobs that can be expressed in SQL."""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (
        SELECT *, if(payload_bytes < 100, NULL,
            nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)) AS refers_to
        FROM (
            SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
                sha256(coalesce(html, '')) AS payload_digest
            FROM pages))"""

SIMILAR_DOCUMENTS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') AS words
        FROM documents
    ), shingles AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (
            SELECT DISTINCT doc_id,
                unnest([words[n:n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
            FROM split)
    ), links AS (
        SELECT a.doc_id AS here, b.doc_id AS there FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY here, there, a.size, b.size
        HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
    ), reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, there FROM reach JOIN links ON reached = here)
    SELECT doc_id, min(reached) AS class_id,
        (SELECT count(*) - 1 FROM links WHERE here = doc_id) AS n_links
    FROM reach GROUP BY doc_id"""
