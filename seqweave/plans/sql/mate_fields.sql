-- Mate fields of primary paired records recomputed from both mates; unmapped mates take their partner's position and strand.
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
p AS (SELECT path, qname, CASE WHEN flag & 64 <> 0 THEN 1 WHEN flag & 128 <> 0 THEN 2 ELSE 0 END AS mate, flag, rname, pos,
             coalesce(list_sum(list_transform(ops, lambda o: CASE WHEN o.op IN ('M', 'D', 'N', '=', 'X') THEN o.len ELSE 0 END)), 0) AS rlen
      FROM rt WHERE flag & 1 <> 0 AND flag & 2304 = 0),
p2 AS (SELECT * FROM p WHERE mate > 0),
j AS (SELECT a.*, b.flag AS o_flag, b.rname AS o_rname, b.pos AS o_pos, b.rlen AS o_rlen
      FROM p2 a JOIN p2 b ON a.path = b.path AND a.qname = b.qname AND b.mate = 3 - a.mate),
k AS (SELECT *, flag & 4 <> 0 AS unm, o_flag & 4 <> 0 AS o_unm,
             (CASE WHEN o_flag & 16 <> 0 THEN o_pos - 1 + o_rlen - 1 ELSE o_pos - 1 END)
             - (CASE WHEN flag & 16 <> 0 THEN pos - 1 + rlen - 1 ELSE pos - 1 END) AS d FROM j),
a AS (SELECT *, CASE WHEN unm AND NOT o_unm THEN o_rname ELSE rname END AS rname2,
             CASE WHEN unm AND NOT o_unm THEN o_pos ELSE pos END AS pos2,
             CASE WHEN o_unm AND NOT unm THEN rname ELSE o_rname END AS o_rname2,
             CASE WHEN o_unm AND NOT unm THEN pos ELSE o_pos END AS o_pos2 FROM k)
SELECT path, qname, CAST(mate AS INTEGER) AS mate, rname2 AS rname, CAST(pos2 AS INTEGER) AS pos,
       CAST((flag & 65479) + (CASE WHEN unm AND NOT o_unm THEN o_flag ELSE flag END & 16)
            + 2 * (CASE WHEN o_unm AND NOT unm THEN flag ELSE o_flag END & 16) + CASE WHEN o_unm THEN 8 ELSE 0 END AS INTEGER) AS flag,
       CASE WHEN unm AND o_unm THEN '*' WHEN rname2 = o_rname2 THEN '=' ELSE o_rname2 END AS rnext,
       CAST(CASE WHEN unm AND o_unm THEN 0 ELSE o_pos2 END AS INTEGER) AS pnext,
       CAST(CASE WHEN unm OR o_unm OR rname <> o_rname THEN 0 ELSE d + sign(d) END AS INTEGER) AS tlen
FROM a
