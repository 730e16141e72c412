WITH RECURSIVE spellings AS (
    SELECT supplier, count(*) AS line_count, upper(regexp_replace(supplier, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM plan_lines WHERE supplier IS NOT NULL GROUP BY supplier
), links AS (
    SELECT a.supplier AS member, b.supplier AS linked
    FROM spellings AS a JOIN spellings AS b ON a.plain <> '' AND b.plain <> '' AND levenshtein(a.plain, b.plain) <= 1
), reached AS (
    SELECT supplier, supplier AS member FROM spellings
    UNION
    SELECT supplier, linked FROM reached JOIN links USING (member)
)
SELECT own.supplier, own.line_count,
    first(kin.supplier ORDER BY kin.line_count DESC, kin.supplier) AS canonical_supplier,
    count(*) AS group_size,
    sum(kin.line_count)::BIGINT AS group_lines
FROM spellings AS own
JOIN reached ON reached.supplier = own.supplier
JOIN spellings AS kin ON kin.supplier = reached.member
GROUP BY ALL
