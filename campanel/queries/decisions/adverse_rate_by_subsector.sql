-- uses: decision_counts
SELECT subsector, ref_year, decision_type,
       count(*) AS n_providers,
       count(*) FILTER (provider_code IS NULL) AS n_unmatched,
       count(*) FILTER (dec_formal_adverse > 0) AS n_adverse,
       n_adverse / n_providers AS adverse_share,
       sum(dec_formal_adverse)::BIGINT AS dec_formal_adverse,
       sum(dec_any_adverse)::BIGINT AS dec_any_adverse
FROM decision_counts LEFT JOIN (SELECT DISTINCT ON (prv) * FROM providers ORDER BY provider_code) USING (prv)
GROUP BY subsector, ref_year, decision_type
