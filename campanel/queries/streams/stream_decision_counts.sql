-- uses: decision_counts
SELECT * FROM decision_counts
