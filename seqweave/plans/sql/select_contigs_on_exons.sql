-- Assembled HLA contigs whose best-AS hit covers an exon of their gene by at least 30 bases and is not tied.
WITH sl AS (SELECT DISTINCT path, line_no, line FROM sam_lines WHERE path LIKE 'hla/%.ctg.sam' AND NOT starts_with(line, '@')),
sf AS (SELECT path, line_no, string_split(line, chr(9)) AS f FROM sl),
rec AS (SELECT path, f[1] AS qname, TRY_CAST(f[2] AS INTEGER) AS flag, f[3] AS rname, TRY_CAST(f[4] AS INTEGER) AS pos, f[6] AS cigar,
               f[12:] AS tags FROM sf WHERE len(f) >= 11),
m AS (SELECT path, qname, rname, pos - 1 AS s,
             pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '[0-9]+[MD]'),
                                                        lambda x: CAST(left(x, length(x) - 1) AS INTEGER))), 0) AS e,
             TRY_CAST(substr(list_filter(tags, lambda t: starts_with(t, 'AS:'))[1], 6) AS INTEGER) AS as_,
             TRY_CAST(substr(list_filter(tags, lambda t: starts_with(t, 'XS:'))[1], 6) AS INTEGER) AS xs,
             regexp_extract(path, '^hla/[^/]*\.(HLA-[^.]+)\.[a-z]+\.sam$', 1) AS gene
      FROM rec WHERE flag & 4 = 0 AND cigar <> '*'),
ex AS (SELECT DISTINCT chrom, gene, chrom_start, chrom_end FROM exon_regions),
ov AS (SELECT m.path, m.qname, m.rname, m.s, m.e, m.as_, m.xs,
              coalesce(max(greatest(least(m.e, ex.chrom_end) - greatest(m.s, ex.chrom_start), 0)), 0) AS ov
       FROM m LEFT JOIN ex ON ex.chrom = m.rname AND ex.gene = m.gene GROUP BY ALL),
w AS (SELECT *, max(as_) OVER (PARTITION BY path, qname) AS best_as,
             max(CASE WHEN as_ = xs THEN 1 ELSE 0 END) OVER (PARTITION BY path, qname) AS tied FROM ov)
SELECT path, qname FROM w WHERE as_ = best_as AND tied = 0 GROUP BY path, qname HAVING max(ov) >= 30
