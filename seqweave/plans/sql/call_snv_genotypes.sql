-- Likeliest genotype of each genome base where it differs from the genome, from all aligned read bases.
WITH sl AS (SELECT DISTINCT path, line_no, line FROM sam_lines WHERE path LIKE 'aln/%'),
sf AS (SELECT path, line_no, string_split(line, chr(9)) AS f FROM sl WHERE NOT starts_with(line, '@')),
rec AS (SELECT path, line_no, f[1] AS qname, TRY_CAST(f[2] AS INTEGER) AS flag, f[3] AS rname, TRY_CAST(f[4] AS INTEGER) AS pos,
               TRY_CAST(f[5] AS INTEGER) AS mapq, f[10] AS seq, f[11] AS qual,
               substr(list_filter(f[12:], lambda t: starts_with(t, 'RG:'))[1], 6) AS rg,
               list_transform(regexp_extract_all(f[6], '[0-9]+[MIDNSHP=X]'),
                              lambda x: {'len': CAST(left(x, length(x) - 1) AS INTEGER), 'op': right(x, 1)}) AS ops
        FROM sf WHERE len(f) >= 11),
op AS (SELECT * EXCLUDE (ops, i), ops[i].op AS op, ops[i].len AS n,
             coalesce(list_sum(list_transform(ops[:i - 1], lambda o: CASE WHEN o.op IN ('M', 'D', 'N', '=', 'X') THEN o.len ELSE 0 END)), 0) AS r,
             coalesce(list_sum(list_transform(ops[:i - 1], lambda o: CASE WHEN o.op IN ('M', 'I', 'S', '=', 'X') THEN o.len ELSE 0 END)), 0) AS q
       FROM (SELECT *, unnest(range(1, len(ops) + 1)) AS i FROM rec WHERE flag & 1796 = 0 AND pos > 0)),
gl AS (SELECT DISTINCT path, line_no, line FROM genome_lines),
hd AS (SELECT path, line_no AS hdr, regexp_extract(line, '^>([^\s]*)', 1) AS name FROM gl WHERE starts_with(line, '>')),
body AS (SELECT g.path, h.hdr, g.line_no, upper(regexp_replace(g.line, '\s', '', 'g')) AS piece
         FROM gl g ASOF JOIN hd h ON g.path = h.path AND g.line_no >= h.hdr WHERE NOT starts_with(g.line, '>')),
contigs AS (SELECT h.name, string_agg(b.piece, '' ORDER BY b.line_no) AS seq FROM hd h JOIN body b USING (path, hdr) GROUP BY h.path, h.name),
bs AS (SELECT o.path, o.rname, o.pos + o.r + k AS pos, c.seq[CAST(o.pos + o.r + k AS BIGINT)] AS ref, upper(o.seq[CAST(o.q + k + 1 AS BIGINT)]) AS b,
              ascii(o.qual[CAST(o.q + k + 1 AS BIGINT)]) - 33 AS ql
       FROM (SELECT *, unnest(range(0, n)) AS k FROM op WHERE op IN ('M', '=', 'X') AND mapq > 0 AND seq <> '*' AND qual <> '*') o
       JOIN contigs c ON c.name = o.rname),
ev AS (SELECT *, pow(10, -ql / 10.0) AS e FROM bs WHERE ql > 2 AND ref IN ('A', 'C', 'G', 'T') AND b IN ('A', 'C', 'G', 'T')),
gt AS (SELECT unnest(['AA', 'AC', 'AG', 'AT', 'CC', 'CG', 'CT', 'GG', 'GT', 'TT']) AS g),
li AS (SELECT path, rname, pos, ref, g, count(*) AS depth,
              sum(log10((CASE WHEN b = g[1] THEN 1 - e ELSE e / 3 END + CASE WHEN b = g[2] THEN 1 - e ELSE e / 3 END) / 2)) AS l
       FROM ev CROSS JOIN gt GROUP BY ALL),
tp AS (SELECT *, max(l) OVER w AS best, max(CASE WHEN g = ref || ref THEN l END) OVER w AS same FROM li WINDOW w AS (PARTITION BY path, rname, pos))
SELECT path, rname, CAST(pos AS INTEGER) AS pos, ref, g AS genotype, depth, 10 * (l - same) AS qual
FROM tp WHERE l >= best - 1e-9 AND same < best - 1e-9
QUALIFY row_number() OVER (PARTITION BY path, rname, pos ORDER BY g) = 1
