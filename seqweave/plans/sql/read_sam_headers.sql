-- Typed SAM header lines with their tag map and the header block (count of @HD lines so far) in each file.
WITH hl AS (SELECT DISTINCT path, line_no, line FROM sam_lines WHERE starts_with(line, '@')),
p AS (SELECT path, line_no, substr(line, 2, 2) AS type, string_split(line, chr(9)) AS parts,
             sum(CASE WHEN substr(line, 2, 2) = 'HD' THEN 1 ELSE 0 END)
               OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block
      FROM hl)
SELECT path, line_no, type,
       map_from_entries(list_transform(parts[2:], lambda t: {'k': split_part(t, ':', 1), 'v': substr(t, instr(t, ':') + 1)})) AS tags,
       CAST(block AS INTEGER) AS block
FROM p
