-- uses: load_facts
SELECT DISTINCT * FROM load_facts
