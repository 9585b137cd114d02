-- Duplicate bit of every record: copies start at the same places within a library.
WITH sl AS (SELECT DISTINCT path, line_no, line FROM sam_lines WHERE path LIKE 'aln/%'),
sf AS (SELECT path, line_no, string_split(line, chr(9)) AS f FROM sl WHERE NOT starts_with(line, '@')),
rec AS (SELECT path, line_no, f[1] AS qname, TRY_CAST(f[2] AS INTEGER) AS flag, f[3] AS rname, TRY_CAST(f[4] AS INTEGER) AS pos,
               TRY_CAST(f[5] AS INTEGER) AS mapq, f[10] AS seq, f[11] AS qual,
               substr(list_filter(f[12:], lambda t: starts_with(t, 'RG:'))[1], 6) AS rg,
               list_transform(regexp_extract_all(f[6], '[0-9]+[MIDNSHP=X]'),
                              lambda x: {'len': CAST(left(x, length(x) - 1) AS INTEGER), 'op': right(x, 1)}) AS ops
        FROM sf WHERE len(f) >= 11),
rg AS (SELECT path, regexp_extract(line, '\tID:([^\t]*)', 1) AS rg, min(nullif(regexp_extract(line, '\tLB:([^\t]*)', 1), '')) AS lb
       FROM sl WHERE starts_with(line, '@RG') GROUP BY ALL),
lb AS (SELECT r.*, coalesce(g.lb, r.path) AS library,
              coalesce(list_sum(list_transform(ops, lambda o: CASE WHEN o.op IN ('M', 'D', 'N', '=', 'X') THEN o.len ELSE 0 END)), 0) AS rlen,
              coalesce(list_position(list_transform(ops, lambda o: o.op NOT IN ('S', 'H')), true), len(ops) + 1) AS a,
              coalesce(list_position(list_transform(list_reverse(ops), lambda o: o.op NOT IN ('S', 'H')), true), len(ops) + 1) AS z
       FROM rec r LEFT JOIN rg g ON g.path = r.path AND g.rg = r.rg),
en AS (SELECT path, line_no, qname, library, flag & 2304 = 0 AS prim,
              CASE WHEN flag & 2308 = 0 THEN {'rname': rname, 'rev': flag & 16 <> 0, 'at': CASE WHEN flag & 16 <> 0
                   THEN pos - 1 + rlen + coalesce(list_sum(list_transform(list_reverse(ops)[:z - 1], lambda o: o.len)), 0)
                   ELSE pos - coalesce(list_sum(list_transform(ops[:a - 1], lambda o: o.len)), 0) END} END AS place
       FROM lb),
te AS (SELECT path, qname, library, count(*) FILTER (WHERE prim) AS ends, list_sort(list(place) FILTER (WHERE place IS NOT NULL)) AS places, min(line_no) AS first
       FROM en GROUP BY path, qname, library),
du AS (SELECT path, qname, library, ends <= 2 AND len(places) > 0
              AND row_number() OVER (PARTITION BY library, places, ends <= 2 ORDER BY path, first) > 1 AS dup FROM te)
SELECT lb.path, lb.line_no, lb.qname, lb.library, CAST((lb.flag & ~1024) | CASE WHEN du.dup THEN 1024 ELSE 0 END AS INTEGER) AS flag
FROM lb JOIN du ON lb.path = du.path AND lb.qname = du.qname AND lb.library = du.library
