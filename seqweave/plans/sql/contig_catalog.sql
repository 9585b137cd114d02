-- Contig catalog of the genome file: file order, length, running offset, non-ACGT count, ALT status.
WITH gl AS (SELECT DISTINCT path, line_no, line FROM genome_lines WHERE path = 'ref/genome.fa'),
hd AS (
  SELECT line_no AS hdr, regexp_extract(line, '^>([^\s]*)', 1) AS name,
         CASE WHEN regexp_matches(line, '^>[^\s]*\s') THEN regexp_extract(line, '^>[^\s]*\s+(.*)$', 1) END AS comment,
         row_number() OVER (ORDER BY line_no) - 1 AS rid
  FROM gl WHERE starts_with(line, '>')),
body AS (
  SELECT h.hdr, upper(regexp_replace(g.line, '\s', '', 'g')) AS piece
  FROM gl g ASOF JOIN hd h ON g.line_no >= h.hdr WHERE NOT starts_with(g.line, '>')),
agg AS (SELECT hdr, sum(length(piece)) AS len, sum(length(regexp_replace(piece, '[ACGT]', '', 'g'))) AS n_ambs FROM body GROUP BY hdr),
alt AS (SELECT DISTINCT split_part(line, chr(9), 1) AS name FROM alt_map_lines
        WHERE NOT starts_with(line, '@') AND len(string_split(line, chr(9))) >= 11)
SELECT CAST(h.rid AS INTEGER) AS rid, h.name, h.comment, CAST(coalesce(a.len, 0) AS INTEGER) AS length,
       CAST(coalesce(sum(coalesce(a.len, 0)) OVER (ORDER BY h.rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset",
       CAST(coalesce(a.n_ambs, 0) AS INTEGER) AS n_ambs, h.name IN (SELECT name FROM alt) AS is_alt
FROM hd h LEFT JOIN agg a USING (hdr)
