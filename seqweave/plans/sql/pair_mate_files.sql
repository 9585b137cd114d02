-- Two mate files joined by record ordinal with a pairing status per read.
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
pairs AS (SELECT a.path AS r1_path, b.path AS r2_path FROM latest a JOIN latest b USING (read_group)
          WHERE a.layout = 'paired' AND b.layout = 'paired' AND a.mate = 1 AND b.mate = 2),
m1 AS (SELECT p.r1_path, p.r2_path, r.read_id, r.name AS name1 FROM pairs p JOIN reads r ON r.path = p.r1_path),
m2 AS (SELECT p.r1_path, p.r2_path, r.read_id, r.name AS name2 FROM pairs p JOIN reads r ON r.path = p.r2_path)
SELECT coalesce(m1.r1_path, m2.r1_path) AS r1_path, coalesce(m1.r2_path, m2.r2_path) AS r2_path,
       coalesce(m1.read_id, m2.read_id) AS read_id, name1, name2,
       CASE WHEN name1 IS NULL OR name2 IS NULL THEN 'orphan'
            WHEN regexp_replace(name1, '/[12]$', '') = regexp_replace(name2, '/[12]$', '') THEN 'paired'
            ELSE 'name_clash' END AS status
FROM m1 FULL OUTER JOIN m2 ON m1.r1_path = m2.r1_path AND m1.r2_path = m2.r2_path AND m1.read_id = m2.read_id
