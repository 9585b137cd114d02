-- Mates and singles of interleaved files: runs of equal names pair off left to right.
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
r AS (SELECT r.path, r.read_id, regexp_replace(r.name, '/[12]$', '') AS nm FROM reads r JOIN latest m USING (path)
      WHERE m.layout = 'interleaved'),
x AS (SELECT path, read_id, nm, lag(nm) OVER w AS prev_nm, lag(read_id) OVER w AS prev_id, lead(nm) OVER w AS next_nm,
             row_number() OVER w AS ord
      FROM r WINDOW w AS (PARTITION BY path ORDER BY read_id)),
y AS (SELECT *, max(CASE WHEN prev_nm IS NULL OR prev_nm <> nm THEN ord END)
                OVER (PARTITION BY path ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start FROM x)
SELECT path, read_id, CASE WHEN (ord - run_start) % 2 = 1 THEN prev_id ELSE read_id END AS pair_id,
       CAST(CASE WHEN (ord - run_start) % 2 = 1 THEN 2 WHEN next_nm IS NOT NULL AND next_nm = nm THEN 1 ELSE 0 END AS INTEGER) AS mate
FROM y
