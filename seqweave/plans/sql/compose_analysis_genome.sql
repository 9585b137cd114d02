-- Analysis genome: genome file then allele file, without ALT-map contigs and decoys, in file order.
WITH gl AS (SELECT DISTINCT path, line_no, line FROM genome_lines),
hd AS (SELECT path, line_no AS hdr, regexp_extract(line, '^>([^\s]*)', 1) AS name,
              row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS ordinal
       FROM gl WHERE starts_with(line, '>')),
body AS (SELECT g.path, h.hdr, g.line_no, upper(regexp_replace(g.line, '\s', '', 'g')) AS piece
         FROM gl g ASOF JOIN hd h ON g.path = h.path AND g.line_no >= h.hdr WHERE NOT starts_with(g.line, '>')),
contigs AS (SELECT h.path, h.name, h.ordinal, coalesce(string_agg(b.piece, '' ORDER BY b.line_no), '') AS seq
            FROM hd h LEFT JOIN body b USING (path, hdr) GROUP BY h.path, h.name, h.ordinal),
alt AS (SELECT DISTINCT split_part(line, chr(9), 1) AS name FROM alt_map_lines
        WHERE NOT starts_with(line, '@') AND len(string_split(line, chr(9))) >= 11),
kept AS (SELECT name, CAST(length(seq) AS INTEGER) AS length, path,
                CASE WHEN path = 'ref/genome.fa' THEN 0 ELSE 1 END AS file_rank, ordinal
         FROM contigs WHERE name NOT IN (SELECT name FROM alt) AND NOT starts_with(name, 'chrUn_decoy'))
SELECT name, length, path, CAST(row_number() OVER (ORDER BY file_rank, ordinal) - 1 AS INTEGER) AS "order" FROM kept
