-- Every record plus one secondary row per XA alternative hit, with strand-flipped bases where the strand differs.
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
base AS (SELECT path, line_no, 0 AS alt_index, qname, flag, rname, pos, mapq, cigar, seq, nm FROM rt),
xa AS (SELECT path, line_no, qname, flag, seq, regexp_extract_all(substr(list_filter(tags, lambda t: starts_with(t, 'XA:'))[1], 6), '([^;]+);', 1) AS es
       FROM rt WHERE len(list_filter(tags, lambda t: starts_with(t, 'XA:'))) > 0),
ent AS (SELECT path, line_no, qname, flag, seq, unnest(es) AS e, generate_subscripts(es, 1) AS i FROM xa),
parts AS (SELECT *, string_split(e, ',') AS p FROM ent)
SELECT * FROM base
UNION ALL
SELECT path, line_no, CAST(i AS INTEGER) AS alt_index, qname,
       CAST(256 + (flag & 1769) + CASE WHEN substr(p[2], 1, 1) = '-' THEN 16 ELSE 0 END AS INTEGER) AS flag,
       p[1] AS rname, abs(TRY_CAST(substr(p[2], 2) AS INTEGER)) AS pos, 0 AS mapq, p[3] AS cigar,
       CASE WHEN (substr(p[2], 1, 1) = '-') <> (flag & 16 <> 0) AND seq <> '*'
            THEN reverse(translate(seq, 'ACGTRYKMBVDHSWNacgtrykmbvdhswn', 'TGCAYRMKVBHDSWNtgcayrmkvbhdswn')) ELSE seq END AS seq,
       TRY_CAST(p[4] AS INTEGER) AS nm
FROM parts
