-- uses: parsed_outcomes
WITH texts(source_column, row_no, text, fragments) AS (
    SELECT 'outcome_text', row_number() OVER (), outcome_text,
           ['ondition', 'SSR', 'essional', 'asual', 'ttrition', 'uccess', 'rogress']
    FROM parsed_outcomes
    UNION ALL
    SELECT 'description', row_number() OVER (), description,
           ['ondition', 'reject', 'Reject', 'not', 'Not', 'Exten', 'exten']
    FROM parsed_outcomes
), words AS (
    SELECT source_column, row_no, fragments, unnest(regexp_extract_all(text, '\pL+')) AS word FROM texts
), hits AS (
    SELECT *, unnest(list_filter(fragments, lambda piece: contains(word, piece))) AS fragment FROM words
)
SELECT source_column, fragment, word, count(*) AS n_uses, count(DISTINCT row_no) AS n_rows FROM hits GROUP BY ALL
