"""seqweave: DNA read alignment and alignment analytics as Spark DataFrame jobs.

Reads, the genome index and alignments are all DataFrames.  The package is laid out as

* ``sources``   – parsers that frame raw text tables (FASTQ, FASTA, QUAL, SAM, BED,
  delivery manifests) into typed rows, and sinks that write SAM / FASTQ text;
* ``functions`` – reusable column expressions (DNA alphabet, CIGAR arithmetic,
  qualities, ordered prefix sums);
* ``operators`` – DataFrame -> DataFrame jobs (read preparation, genome tables,
  seeding, chaining, extension, hit ranking, pairing, ALT lifting, HLA typing);
* ``plans``     – end-to-end jobs that read the input tables of a folder and
  compose operators, one function per report;
* ``streaming`` – Structured Streaming jobs over the delivery manifest.
"""

__version__ = "0.1.0"
