-- Maximal exact matches of at least 19 bases between each read strand and the genome file.
WITH gl AS (SELECT DISTINCT path, line_no, line FROM genome_lines WHERE path = 'ref/genome.fa'),
hd AS (SELECT line_no AS hdr, regexp_extract(line, '^>([^\s]*)', 1) AS contig, row_number() OVER (ORDER BY line_no) - 1 AS corder
       FROM gl WHERE starts_with(line, '>')),
body AS (SELECT h.contig, h.corder, g.line_no, upper(regexp_replace(g.line, '\s', '', 'g')) AS piece
         FROM gl g ASOF JOIN hd h ON g.line_no >= h.hdr WHERE NOT starts_with(g.line, '>')),
contigs AS (SELECT contig, corder, string_agg(piece, '' ORDER BY line_no) AS seq FROM body GROUP BY contig, corder),
gk AS (
  SELECT contig, corder, rpos, s FROM (
    SELECT contig, corder, i - 1 AS rpos, substr(seq, i, 19) AS s
    FROM contigs, generate_series(1, length(seq) - 19 + 1) AS t(i)) WHERE regexp_full_match(s, '[ACGT]{19}')),
f AS (SELECT DISTINCT path FROM read_files WHERE format = 'fastq'),
l AS (SELECT DISTINCT r.path, r.line_no, r.line FROM read_lines r SEMI JOIN f USING (path)),
g AS (SELECT path, line_no // 4 AS read_id,
             max(CASE WHEN line_no % 4 = 0 THEN line END) AS l0, max(CASE WHEN line_no % 4 = 1 THEN line END) AS l1,
             max(CASE WHEN line_no % 4 = 2 THEN line END) AS l2, max(CASE WHEN line_no % 4 = 3 THEN line END) AS l3,
             count(*) AS n
      FROM l GROUP BY path, line_no // 4),
reads AS (SELECT path, CAST(read_id AS BIGINT) AS read_id, regexp_replace(upper(l1), '[^ACGT]', 'N', 'g') AS seq
          FROM g WHERE n = 4 AND starts_with(l0, '@') AND starts_with(l2, '+') AND length(l1) = length(l3)),
strands AS (SELECT path, read_id, false AS is_rev, seq, length(seq) AS rlen FROM reads
            UNION ALL SELECT path, read_id, true, reverse(translate(seq, 'ACGTN', 'TGCAN')), length(seq) FROM reads),
rk AS (SELECT * FROM (SELECT path, read_id, is_rev, rlen, i - 1 AS qpos, substr(seq, i, 19) AS s
                      FROM strands, generate_series(1, length(seq) - 19 + 1) AS t(i))
       WHERE regexp_full_match(s, '[ACGT]{19}')),
hits AS (SELECT r.path, r.read_id, r.is_rev, r.rlen, r.qpos, k.contig, k.corder, k.rpos, k.rpos - r.qpos AS diag
         FROM rk r JOIN gk k USING (s)),
isl AS (SELECT *, qpos - row_number() OVER (PARTITION BY path, read_id, is_rev, contig, diag ORDER BY qpos) AS grp FROM hits),
mem AS (SELECT path, read_id, is_rev, contig, any_value(corder) AS corder, diag, any_value(rlen) AS rlen,
               min(qpos) AS q0, max(qpos) + 19 AS q1 FROM isl GROUP BY path, read_id, is_rev, contig, diag, grp),
matches AS (SELECT path, read_id, is_rev, CAST(CASE WHEN is_rev THEN rlen - q1 ELSE q0 END AS INTEGER) AS qb,
                   CAST(CASE WHEN is_rev THEN rlen - q0 ELSE q1 END AS INTEGER) AS qe, contig, corder,
                   CAST(diag + q0 AS INTEGER) AS rb, CAST(q1 - q0 AS INTEGER) AS length FROM mem)
SELECT path, read_id, is_rev, qb, qe, contig, rb, length FROM matches
