-- Upper-cased genome bases under each mapped record's reference span, clamped to the contig end.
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
hd AS (SELECT path, line_no AS hdr, regexp_extract(line, '^>([^\s]*)', 1) AS name,
              row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS ordinal
       FROM gl WHERE starts_with(line, '>')),
body AS (SELECT g.path, h.hdr, g.line_no, upper(regexp_replace(g.line, '\s', '', 'g')) AS piece
         FROM gl g ASOF JOIN hd h ON g.path = h.path AND g.line_no >= h.hdr WHERE NOT starts_with(g.line, '>')),
contigs AS (SELECT h.path, h.name, h.ordinal, coalesce(string_agg(b.piece, '' ORDER BY b.line_no), '') AS seq
            FROM hd h LEFT JOIN body b USING (path, hdr) GROUP BY h.path, h.name, h.ordinal),
sp AS (SELECT r.path, r.line_no, r.rname, r.pos - 1 AS s,
              r.pos - 1 + coalesce(list_sum(list_transform(r.ops, lambda o: CASE WHEN o.op IN ('M', 'D', 'N', '=', 'X') THEN o.len ELSE 0 END)), 0) AS e,
              c.seq
       FROM rt r JOIN contigs c ON c.name = r.rname WHERE r.flag & 4 = 0 AND r.cigar <> '*'),
cl AS (SELECT path, line_no, rname, least(s, least(e, length(seq))) AS s, least(e, length(seq)) AS e, seq FROM sp)
SELECT path, line_no, rname, CAST(s AS INTEGER) AS ref_start, CAST(e AS INTEGER) AS ref_end, substr(seq, CAST(s + 1 AS BIGINT), CAST(e - s AS BIGINT)) AS ref_seq
FROM cl
