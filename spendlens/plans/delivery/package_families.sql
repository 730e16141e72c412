-- uses: served_rows
WITH RECURSIVE links AS (
    SELECT advertiser_id, code, left(package, 6) AS linked FROM served_rows
    UNION
    SELECT advertiser_id, left(package, 6), code FROM served_rows
), reached AS (
    SELECT advertiser_id, code, code AS origin FROM links WHERE code IS NOT NULL
    UNION
    SELECT advertiser_id, linked, origin FROM reached JOIN links USING (advertiser_id, code) WHERE linked > origin
), members AS (
    SELECT advertiser_id, code, min(origin) AS family_code FROM reached GROUP BY ALL
)
SELECT advertiser_id, code, family_code,
    count(*) OVER kin AS family_size,
    coalesce(sum(impressions) OVER kin, 0)::BIGINT AS family_impressions
FROM members
LEFT JOIN (SELECT advertiser_id, code, sum(impressions) AS impressions FROM served_rows GROUP BY ALL)
    USING (advertiser_id, code)
WINDOW kin AS (PARTITION BY advertiser_id, family_code)
