-- uses: panel_raw
WITH marked AS (
    SELECT *, list(ref_year) OVER (PARTITION BY prv) AS years FROM panel_raw WHERE prv IS NOT NULL
)
SELECT subsector, ref_year, count(DISTINCT prv) AS n_providers,
       count(DISTINCT prv) FILTER (NOT list_contains(years, ref_year - 1)) AS n_entering,
       count(DISTINCT prv) FILTER (NOT list_contains(years, ref_year + 1)) AS n_leaving,
       count(DISTINCT prv) FILTER (list_contains(years, 2017)) AS n_surviving,
       avg(attrition_all) FILTER (list_contains(years, 2017)) AS attrition_surviving,
       avg(attrition_all) FILTER (NOT list_contains(years, 2017)) AS attrition_closed
FROM marked GROUP BY subsector, ref_year
