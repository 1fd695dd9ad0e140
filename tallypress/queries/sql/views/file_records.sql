-- A line break or comma separates only where an even number of quotes has gone before it.
WITH lines AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_name, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS parts FROM drop_files)
), marked_lines AS (
    SELECT *, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (PARTITION BY file_name
        ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts
    FROM lines
), texts AS (
    SELECT file_name, place, regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\r$', '') AS text
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY file_name ORDER BY line_no) AS place FROM marked_lines)
    GROUP BY file_name, place
), pieces AS (
    SELECT file_name, place, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT *, string_split(text, ',') AS parts FROM texts WHERE text <> '')
), marked_pieces AS (
    SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (PARTITION BY file_name, place
        ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts
    FROM pieces
), written AS (
    SELECT file_name, place, field_no, string_agg(piece, ',' ORDER BY piece_no) AS field
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY file_name, place ORDER BY piece_no) AS field_no
        FROM marked_pieces)
    GROUP BY file_name, place, field_no
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY place) - 1 AS record_no,
    list(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END ORDER BY field_no) AS fields
FROM written
GROUP BY file_name, place
