-- Every line that is not blank. `key` is null for a damaged one.
WITH lines AS (
    SELECT file_key, unnest(regexp_split_to_array(body, '\r?\n')) AS line,
           generate_subscripts(regexp_split_to_array(body, '\r?\n'), 1)::INTEGER AS line_no
    FROM ledger_files
), objects AS (
    -- DuckDB tolerates trailing commas, NaN and Infinity, which JSON does not have.
    SELECT *, CASE WHEN json_valid(line) AND NOT regexp_matches(
        regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'
    ) THEN line END AS object
    FROM lines
    WHERE regexp_matches(line, '[^ \t]')
)
SELECT file_key, line_no, line,
       CASE WHEN json_type(object, '/key') = 'VARCHAR' THEN object ->> '/key' END AS key,
       CASE WHEN json_type(object, '/processed_at') = 'VARCHAR'
            THEN object ->> '/processed_at' END AS time_text
FROM objects
