-- Occurrence count and first position of every 19-base k-mer of the genome file's forward strand.
WITH gl AS (SELECT DISTINCT path, line_no, line FROM genome_lines WHERE path = 'ref/genome.fa'),
hd AS (SELECT line_no AS hdr, regexp_extract(line, '^>([^\s]*)', 1) AS contig, row_number() OVER (ORDER BY line_no) - 1 AS corder
       FROM gl WHERE starts_with(line, '>')),
body AS (SELECT h.contig, h.corder, g.line_no, upper(regexp_replace(g.line, '\s', '', 'g')) AS piece
         FROM gl g ASOF JOIN hd h ON g.line_no >= h.hdr WHERE NOT starts_with(g.line, '>')),
contigs AS (SELECT contig, corder, string_agg(piece, '' ORDER BY line_no) AS seq FROM body GROUP BY contig, corder),
gk AS (
  SELECT contig, corder, rpos, s FROM (
    SELECT contig, corder, i - 1 AS rpos, substr(seq, i, 19) AS s
    FROM contigs, generate_series(1, length(seq) - 19 + 1) AS t(i)) WHERE regexp_full_match(s, '[ACGT]{19}'))
SELECT CAST(list_sum(list_transform(range(19), lambda j: (instr('ACGT', s[j + 1]) - 1) * pow(4, 18 - j))) AS BIGINT) AS kmer,
       count(*) AS occ, arg_min(contig, corder * 4294967296 + rpos) AS first_contig,
       CAST(arg_min(rpos, corder * 4294967296 + rpos) AS INTEGER) AS first_rpos
FROM gk GROUP BY s
