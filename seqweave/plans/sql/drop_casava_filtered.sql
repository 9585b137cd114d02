-- Reads left after dropping Casava-filtered reads and their mates in the partner file.
WITH f AS (SELECT DISTINCT path FROM read_files WHERE format = 'fastq'),
l AS (SELECT DISTINCT r.path, r.line_no, r.line FROM read_lines r SEMI JOIN f USING (path)),
g AS (SELECT path, line_no // 4 AS read_id,
             max(CASE WHEN line_no % 4 = 0 THEN line END) AS l0, max(CASE WHEN line_no % 4 = 1 THEN line END) AS l1,
             max(CASE WHEN line_no % 4 = 2 THEN line END) AS l2, max(CASE WHEN line_no % 4 = 3 THEN line END) AS l3,
             count(*) AS n
      FROM l GROUP BY path, line_no // 4),
reads AS (
  SELECT path, CAST(read_id AS BIGINT) AS read_id, regexp_extract(l0, '^@([^ \t]*)', 1) AS name,
         CASE WHEN regexp_matches(l0, '^@[^ \t]*[ \t]') THEN regexp_extract(l0, '^@[^ \t]*[ \t](.*)$', 1) END AS comment,
         l1 AS seq, l3 AS qual
  FROM g WHERE n = 4 AND starts_with(l0, '@') AND starts_with(l2, '+') AND length(l1) = length(l3)),
latest AS (SELECT path, arg_max(layout, delivered_at) AS layout, arg_max(mate, delivered_at) AS mate,
                  arg_max(quality_offset, delivered_at) AS quality_offset, arg_max(read_group, delivered_at) AS read_group
           FROM read_files GROUP BY path),
pairs AS (SELECT a.path AS r1, b.path AS r2 FROM latest a JOIN latest b USING (read_group)
          WHERE a.layout = 'paired' AND b.layout = 'paired' AND a.mate = 1 AND b.mate = 2),
partner AS (SELECT r1 AS path, r2 AS other FROM pairs UNION ALL SELECT r2, r1 FROM pairs),
bad AS (SELECT path, read_id FROM reads
        WHERE comment IS NOT NULL AND instr(comment, ':') > 0 AND substr(comment, instr(comment, ':') + 1, 1) = 'Y'),
drop_ AS (SELECT path, read_id FROM bad UNION SELECT p.other, b.read_id FROM bad b JOIN partner p USING (path))
SELECT r.path, r.read_id, r.name FROM reads r JOIN latest USING (path) ANTI JOIN drop_ d ON r.path = d.path AND r.read_id = d.read_id
