-- Mate-1 reads recovered from primary SAM records: reverse strand undone, qualities capped at '~'.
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
SELECT path, qname, 1 AS mate,
       CASE WHEN flag & 16 <> 0 THEN reverse(translate(seq, 'ACGTacgt', 'TGCAtgca')) ELSE seq END AS seq,
       CASE WHEN qual = '*' THEN NULL
            ELSE regexp_replace(CASE WHEN flag & 16 <> 0 THEN reverse(qual) ELSE qual END, '[^\x00-\x7e]', '~', 'g') END AS qual,
       rg AS read_group
FROM rt WHERE flag & 2304 = 0 AND seq <> '*' AND flag & 64 <> 0
