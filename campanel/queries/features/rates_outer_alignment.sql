-- uses: rate_series
SELECT code_year, a.provider_code, a.ref_year,
       a.rate AS success_all, b.rate AS success_dom, c.rate AS success_int,
       d.rate AS attrition_all, e.rate AS attrition_dom, f.rate AS attrition_int,
       list_count([a.series, b.series, c.series, d.series, e.series, f.series])::INTEGER AS n_series
FROM (FROM rate_series WHERE series = 'success_all') a
FULL JOIN (FROM rate_series WHERE series = 'success_dom') b USING (code_year)
FULL JOIN (FROM rate_series WHERE series = 'success_int') c USING (code_year)
FULL JOIN (FROM rate_series WHERE series = 'attrition_all') d USING (code_year)
FULL JOIN (FROM rate_series WHERE series = 'attrition_dom') e USING (code_year)
FULL JOIN (FROM rate_series WHERE series = 'attrition_int') f USING (code_year)
