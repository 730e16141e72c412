-- uses: spend_combined, supplier_name_groups
SELECT advertiser_id, canonical_supplier, week_year, week,
    sum(spend) AS spend,
    sum(unpriced_lines)::BIGINT AS unpriced_lines,
    count(*) AS spellings
FROM spend_combined
LEFT JOIN supplier_name_groups USING (supplier)
GROUP BY ALL
