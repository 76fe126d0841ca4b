-- uses: labelled_load
SELECT ref_year, bfoe, provider_code, round(sum(eftsl), 6) AS amount
FROM labelled_load WHERE ref_year IS NOT NULL AND bfoe IS NOT NULL AND provider_code IS NOT NULL
GROUP BY ALL HAVING amount > 0
