-- Ambiguous genome letters under each mapped span, whether it runs past its contig, and its genome-wide start.
WITH sl AS (SELECT DISTINCT path, line_no, line FROM sam_lines WHERE path LIKE 'aln/%' AND NOT starts_with(line, '@')),
sf AS (SELECT path, line_no, string_split(line, chr(9)) AS f FROM sl),
rec AS (SELECT path, line_no, f[1] AS qname, TRY_CAST(f[2] AS INTEGER) AS flag, f[3] AS rname, TRY_CAST(f[4] AS INTEGER) AS pos,
               TRY_CAST(f[5] AS INTEGER) AS mapq, f[6] AS cigar, f[10] AS seq, f[11] AS qual, f[12:] AS tags
        FROM sf WHERE len(f) >= 11),
rt AS (SELECT *, substr(list_filter(tags, lambda t: starts_with(t, 'RG:'))[1], 6) AS rg,
              TRY_CAST(substr(list_filter(tags, lambda t: starts_with(t, 'NM:'))[1], 6) AS INTEGER) AS nm,
              list_transform(regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]'),
                             lambda x: {'len': CAST(left(x, length(x) - 1) AS INTEGER), 'op': right(x, 1)}) AS ops
       FROM rec),
gl AS (SELECT DISTINCT path, line_no, line FROM genome_lines),
hd AS (SELECT path, line_no AS hdr, regexp_extract(line, '^>([^\s]*)', 1) AS name FROM gl WHERE starts_with(line, '>')),
body AS (SELECT g.path, h.hdr, g.line_no, upper(regexp_replace(g.line, '\s', '', 'g')) AS piece
         FROM gl g ASOF JOIN hd h ON g.path = h.path AND g.line_no >= h.hdr WHERE NOT starts_with(g.line, '>')),
off AS (SELECT path, hdr, piece, coalesce(sum(length(piece)) OVER (PARTITION BY path, hdr ORDER BY line_no
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM body),
ctg AS (SELECT h.path, h.name, h.hdr, coalesce(sum(length(b.piece)), 0) AS len FROM hd h LEFT JOIN body b USING (path, hdr)
        GROUP BY h.path, h.name, h.hdr),
goff AS (SELECT name, len, coalesce(sum(len) OVER (ORDER BY CASE WHEN path = 'ref/genome.fa' THEN 0 ELSE 1 END, hdr
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS goffset FROM ctg),
bases AS (SELECT h.name AS contig, o.start + i - 1 AS pos, substr(o.piece, i, 1) AS base
          FROM off o JOIN hd h USING (path, hdr), generate_series(1, length(o.piece)) AS t(i) WHERE regexp_matches(o.piece, '[^ACGT]')),
amb AS (SELECT contig, pos, base, pos - row_number() OVER (PARTITION BY contig, base ORDER BY pos) AS isl
        FROM bases WHERE base NOT IN ('A', 'C', 'G', 'T')),
holes AS (SELECT contig, min(pos) AS hs, max(pos) + 1 AS he FROM amb GROUP BY contig, base, isl),
sp AS (SELECT path, line_no, rname, pos - 1 AS s,
              pos - 1 + coalesce(list_sum(list_transform(ops, lambda o: CASE WHEN o.op IN ('M', 'D', 'N', '=', 'X') THEN o.len ELSE 0 END)), 0) AS e
       FROM rt WHERE flag & 4 = 0 AND cigar <> '*'),
cov AS (SELECT sp.path, sp.line_no, sum(least(holes.he, sp.e) - greatest(holes.hs, sp.s)) AS xn
        FROM sp JOIN holes ON holes.contig = sp.rname AND holes.hs < sp.e AND holes.he > sp.s GROUP BY sp.path, sp.line_no)
SELECT sp.path, sp.line_no, CAST(coalesce(cov.xn, 0) AS INTEGER) AS xn, coalesce(sp.e > g.len, false) AS crosses_end,
       CAST(g.goffset + sp.s AS BIGINT) AS global_start
FROM sp LEFT JOIN goff g ON g.name = sp.rname LEFT JOIN cov ON cov.path = sp.path AND cov.line_no = sp.line_no
