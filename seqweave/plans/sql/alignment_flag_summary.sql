-- Record counts per read group by kind of record.
WITH sl AS (SELECT DISTINCT path, line_no, line FROM sam_lines WHERE path LIKE 'aln/%' AND NOT starts_with(line, '@')),
sf AS (SELECT path, line_no, string_split(line, chr(9)) AS f FROM sl),
rec AS (SELECT path, line_no, f[1] AS qname, TRY_CAST(f[2] AS INTEGER) AS flag, f[3] AS rname, TRY_CAST(f[4] AS INTEGER) AS pos,
               TRY_CAST(f[5] AS INTEGER) AS mapq, f[6] AS cigar, f[10] AS seq, f[11] AS qual, f[12:] AS tags
        FROM sf WHERE len(f) >= 11),
rt AS (SELECT *, substr(list_filter(tags, lambda t: starts_with(t, 'RG:'))[1], 6) AS rg,
              TRY_CAST(substr(list_filter(tags, lambda t: starts_with(t, 'NM:'))[1], 6) AS INTEGER) AS nm,
              list_transform(regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]'),
                             lambda x: {'len': CAST(left(x, length(x) - 1) AS INTEGER), 'op': right(x, 1)}) AS ops
       FROM rec)
SELECT rg AS read_group, count(*) AS records,
       count(*) FILTER (WHERE flag & 2304 = 0) AS "primary",
       count(*) FILTER (WHERE flag & 256 <> 0) AS secondary,
       count(*) FILTER (WHERE flag & 2048 <> 0) AS supplementary,
       count(*) FILTER (WHERE flag & 2304 = 0 AND flag & 4 = 0) AS mapped_primary,
       count(*) FILTER (WHERE flag & 2304 = 0 AND flag & 4 = 0 AND flag & 1 <> 0 AND flag & 2 <> 0) AS proper_pairs,
       count(*) FILTER (WHERE flag & 2304 = 0 AND flag & 4 = 0 AND flag & 1 <> 0 AND flag & 8 <> 0) AS mate_unmapped,
       count(*) FILTER (WHERE flag & 2304 = 0 AND flag & 4 = 0 AND mapq = 0) AS mapq0
FROM rt GROUP BY rg
