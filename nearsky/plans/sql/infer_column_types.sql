WITH cells AS (
    SELECT file_path, line_no, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS t
    FROM $split_lines
)
SELECT file_path, column_no, h.t AS column_name,
       CASE WHEN count(b.t) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(b.t, '[+-]?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(b.t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                          AND isfinite(TRY_CAST(b.t AS DOUBLE)) IS TRUE) THEN 'double'
            WHEN bool_and(regexp_matches(b.t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND b.t NOT LIKE '0000%'
                          AND TRY_CAST(left(b.t, 10) AS DATE) IS NOT NULL) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(b.t) AS filled, count(*) FILTER (b.t = 'NA') AS na_values
FROM (SELECT * FROM cells WHERE line_no = 1) h
LEFT JOIN (SELECT * FROM cells WHERE line_no > 1 AND t IS NOT NULL) b USING (file_path, column_no)
GROUP BY file_path, column_no, h.t
