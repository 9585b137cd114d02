-- Runs of equal read depth along every contig of each alignment file.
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
sq AS (SELECT path, regexp_extract(line, '\tSN:([^\t]*)', 1) AS contig, max(TRY_CAST(regexp_extract(line, '\tLN:([^\t]*)', 1) AS INTEGER)) AS length
       FROM sl WHERE starts_with(line, '@SQ') GROUP BY ALL),
ch AS (SELECT path, rname AS contig, pos - 1 + r AS spot, 1 AS c FROM op WHERE op IN ('M', '=', 'X')
       UNION ALL SELECT path, rname, pos - 1 + r + n, -1 FROM op WHERE op IN ('M', '=', 'X')
       UNION ALL SELECT path, contig, 0, 0 FROM sq),
pl AS (SELECT path, contig, spot, length, sum(c) AS c FROM ch JOIN sq USING (path, contig) WHERE spot < length GROUP BY ALL HAVING sum(c) <> 0 OR spot = 0)
SELECT path, contig, CAST(spot AS INTEGER) AS run_start, CAST(coalesce(lead(spot) OVER w, length) AS INTEGER) AS run_end, CAST(sum(c) OVER w AS BIGINT) AS depth
FROM pl WINDOW w AS (PARTITION BY path, contig ORDER BY spot)
