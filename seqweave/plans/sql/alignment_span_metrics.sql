-- Genome end, read length, clips and the simple score of each mapped record from CIGAR and NM.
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
m AS (SELECT path, line_no, pos, coalesce(nm, 0) AS nm, ops,
             coalesce(list_sum(list_transform(ops, lambda o: CASE WHEN o.op IN ('M', 'D', 'N') THEN o.len ELSE 0 END)), 0) AS ref_len,
             coalesce(list_sum(list_transform(ops, lambda o: CASE WHEN o.op IN ('M', 'I', 'S', 'H') THEN o.len ELSE 0 END)), 0) AS read_len,
             coalesce(list_sum(list_transform(ops, lambda o: CASE WHEN o.op = 'M' THEN o.len ELSE 0 END)), 0) AS m_len,
             len(list_filter(ops, lambda o: o.op IN ('I', 'D'))) AS gaps,
             coalesce(list_sum(list_transform(ops, lambda o: CASE WHEN o.op IN ('I', 'D') THEN o.len ELSE 0 END)), 0) AS gap_bases
      FROM rt WHERE flag & 4 = 0 AND cigar <> '*')
SELECT path, line_no, CAST(pos - 1 + ref_len AS INTEGER) AS ref_end, CAST(ref_len AS INTEGER) AS ref_len,
       CAST(read_len AS INTEGER) AS read_len,
       CAST(CASE WHEN len(ops) > 0 AND ops[1].op IN ('S', 'H') THEN ops[1].len ELSE 0 END AS INTEGER) AS clip_left,
       CAST(CASE WHEN len(ops) > 1 AND ops[-1].op IN ('S', 'H') THEN ops[-1].len ELSE 0 END AS INTEGER) AS clip_right,
       CAST(m_len - 5 * (nm - gap_bases) - 6 * gaps - gap_bases AS INTEGER) AS score
FROM m
