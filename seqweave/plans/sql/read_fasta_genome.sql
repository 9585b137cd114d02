-- One row per FASTA record of both genome files with the assembled, upper-cased sequence.
WITH gl AS (SELECT DISTINCT path, line_no, line FROM genome_lines),
hd AS (
  SELECT path, line_no AS hdr, regexp_extract(line, '^>([^\s]*)', 1) AS name,
         CASE WHEN regexp_matches(line, '^>[^\s]*\s') THEN regexp_extract(line, '^>[^\s]*\s+(.*)$', 1) END AS comment,
         row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS file_order
  FROM gl WHERE starts_with(line, '>')),
body AS (
  SELECT g.path, h.hdr, g.line_no, upper(regexp_replace(g.line, '\s', '', 'g')) AS piece
  FROM gl g ASOF JOIN hd h ON g.path = h.path AND g.line_no >= h.hdr WHERE NOT starts_with(g.line, '>')),
seqs AS (SELECT path, hdr, string_agg(piece, '' ORDER BY line_no) AS seq FROM body WHERE piece <> '' GROUP BY path, hdr)
SELECT h.path, h.name, h.comment, coalesce(s.seq, '') AS seq, CAST(length(coalesce(s.seq, '')) AS INTEGER) AS length,
       CAST(h.file_order AS INTEGER) AS file_order,
       CAST(coalesce(sum(length(coalesce(s.seq, ''))) OVER (PARTITION BY h.path ORDER BY h.hdr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset"
FROM hd h LEFT JOIN seqs s USING (path, hdr)
