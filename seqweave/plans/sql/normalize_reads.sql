-- Reads with mate suffix removed, bases folded to ACGTN and Phred+64 qualities shifted to Phred+33.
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
           FROM read_files GROUP BY path)
SELECT r.path, r.read_id, regexp_replace(r.name, '/[0-9]$', '') AS name,
       regexp_replace(upper(r.seq), '[^ACGT]', 'N', 'g') AS seq,
       CASE WHEN m.quality_offset = 64 THEN array_to_string(list_transform(string_split(r.qual, ''), lambda c: chr(ascii(c) - 31)), '')
            ELSE r.qual END AS qual
FROM reads r JOIN latest m USING (path)
