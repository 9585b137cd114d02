"""FASTQ text with re-loaded lines."""

from seqweave.sources import fastq


def test_copies_of_a_line_count_once_and_the_text_is_shuffled_once(spark):
    # Made-up records: one whole, one whose last line is missing while another line came twice.
    text = ["@a", "ACGT", "+", "IIII", "@b", "GG", "+"]
    rows = [("f", i, line) for i, line in enumerate(text)] + [("f", 1, "ACGT"), ("f", 5, "GG")]
    reads, rejects = fastq.parse_fastq(spark.createDataFrame(rows, "path string, line_no long, line string"))
    assert reads._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in reads.collect()] == [("f", 0, "a", None, "ACGT", "IIII")]
    assert [tuple(r) for r in rejects.collect()] == [("f", 1, 4, 3, "incomplete")]
