-- Distinct exon intervals of the gene HLA-A.
SELECT DISTINCT chrom, chrom_start, chrom_end, gene FROM exon_regions WHERE gene = 'HLA-A'
