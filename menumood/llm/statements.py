"""Reference DuckDB SQL that the tests use to verify the results of corpus queries."""

FILL_IN_MIDDLE_SQL = """
WITH hashed AS (
    SELECT doc_id, coalesce(text, '') AS text, sha256('1:' || doc_id) AS digest FROM documents
), drawn AS (
    SELECT *, length(text) AS n,
        list_transform([1, 9, 17, 25], lambda k: ('0x' || substr(digest, k, 8))::BIGINT) AS h
    FROM hashed
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        '<P>' || substr(text, 1, low) AS p, '<M>' || substr(text, low + 1, high - low) AS m,
        '<S>' || substr(text, high + 1) AS s,
        CASE WHEN doc_id IS NULL OR n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90
            THEN 'plain' WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, IF(form = 'plain', NULL, low) AS prefix_chars,
    IF(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE text END)
        AS output_sha256,
    sha256(text) AS restored_sha256
FROM cut
"""
