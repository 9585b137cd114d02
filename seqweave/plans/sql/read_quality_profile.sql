-- Base quality and composition per file and sequencing cycle.
WITH f AS (SELECT DISTINCT path FROM read_files WHERE format = 'fastq'),
l AS (SELECT DISTINCT r.path, r.line_no, r.line FROM read_lines r SEMI JOIN f USING (path)),
g AS (SELECT path, line_no // 4 AS read_id,
             max(CASE WHEN line_no % 4 = 0 THEN line END) AS l0, max(CASE WHEN line_no % 4 = 1 THEN line END) AS l1,
             max(CASE WHEN line_no % 4 = 2 THEN line END) AS l2, max(CASE WHEN line_no % 4 = 3 THEN line END) AS l3,
             count(*) AS n
      FROM l GROUP BY path, line_no // 4),
m AS (SELECT path, coalesce(arg_max_null(quality_offset, delivered_at), 33) AS o FROM read_files GROUP BY path),
b AS (SELECT path, unnest(range(1, length(l1) + 1)) AS cycle, l1, l3 FROM g
      WHERE n = 4 AND starts_with(l0, '@') AND starts_with(l2, '+') AND length(l1) = length(l3)),
c AS (SELECT path, cycle, upper(l1[cycle]) AS base, ascii(l3[cycle]) - o AS q FROM b JOIN m USING (path))
SELECT path, CAST(cycle AS INTEGER) AS cycle, count(*) AS n_reads, avg(q) AS mean_quality, count(*) FILTER (WHERE q >= 30) AS n_q30,
       count(*) FILTER (WHERE base = 'A') AS n_a, count(*) FILTER (WHERE base = 'C') AS n_c, count(*) FILTER (WHERE base = 'G') AS n_g,
       count(*) FILTER (WHERE base = 'T') AS n_t, count(*) FILTER (WHERE base NOT IN ('A', 'C', 'G', 'T')) AS n_other
FROM c GROUP BY path, cycle
