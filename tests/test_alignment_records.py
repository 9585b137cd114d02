"""Rules for SAM records and seeds that small made-up rows can show."""

from seqweave.operators import alignments, validation
from seqweave.plans import align_jobs
from seqweave.sources import sam


def parsed(spark, *lines):
    rows = [("aln/x.sam", i, line) for i, line in enumerate(lines)]
    return sam.parse_sam(spark.createDataFrame(rows, "path string, line_no long, line string"))


def test_unmapped_mates_take_position_and_strand(spark):
    records, _, _ = parsed(spark, "p\t89\tchr1\t501\t60\t4M\t*\t0\t0\tACGT\tIIII", "p\t165\t*\t0\t0\t*\t*\t0\t0\tACGT\tIIII")
    got = {r.mate: (r.flag, r.rname, r.pos, r.rnext, r.pnext, r.tlen) for r in alignments.mate_fields(records).collect()}
    assert got == {1: (121, "chr1", 501, "=", 501, 0), 2: (181, "chr1", 501, "=", 501, 0)}


def test_repeated_tags_are_rejected(spark):
    row = "r\t0\tchr1\t1\t60\t4M\t*\t0\t0\tACGT\tIIII\tNM:i:0"
    records, headers, rejects = parsed(spark, "@RG\tID:a\tID:b\tLB:x", row, row + "\tNM:i:1", "short\t0")
    assert [r.line_no for r in records.collect()] == [1]
    assert {r.line_no: r.n_fields for r in rejects.collect()} == {2: 13, 3: 2}
    assert sam.parse_headers(headers).first().tags == {"ID": "a", "LB": "x"}


def test_every_fault_of_a_record_is_named(spark):
    row = lambda name, flag, *more, rname="chr1", pos=1, cigar="4M", seq="ACGT", qual="IIII": "\t".join(
        [name, str(flag), rname, str(pos), "60", cigar, "*", "0", "0", seq, qual, *more])
    faulty = [  # made-up records, each with the faults it must be reported for
        ("@SQ\tSN:chr1\tLN:100", []), ("@RG\tID:a", []), (row("good", 0, "RG:Z:a", "NM:i:0"), []), ("short\t0\tchr1", ["unreadable"]),
        (row("tags", 0, "NM:i:0", "NM:i:0"), ["unreadable"]), (row("flag", "x"), ["unreadable"]), (row("half", 0, pos="1.5"), ["unreadable"]),
        (row("lost", 0, rname="chr9"), ["unknown_contig"]), (row("end", 0, "NM:i:7", pos=98), ["past_end"]), (row("fits", 0, pos=97), []),
        (row("size", 0, "NM:i:7", cigar="5M"), ["cigar_length"]), (row("qual", 0, qual="III"), ["quality_length"]), (row("group", 0, "RG:Z:b"), ["unknown_read_group"]),
        (row("edits", 0, "NM:i:3"), ["wrong_nm"]), (row("twice", 0), ["repeated_primary"]), (row("twice", 16), ["repeated_primary"]), (row("twice", 256), []),
        (row("pair", 65), []), (row("pair", 129), []), (row("alone", 65), ["missing_mate"]), (row("alone", 2177), []), (row("free", 4, rname="*", pos=0, cigar="*"), [])]
    lines = spark.createDataFrame([("a.sam", i, line) for i, (line, _) in enumerate(faulty)], "path string, line_no long, line string")
    edits = spark.createDataFrame([("a.sam", i, 0) for i in range(len(faulty))], "path string, line_no long, nm int")
    found = sorted((r.line_no, r.problem) for r in validation.find_problems(lines, edits).collect())
    assert found == [(i, p) for i, (_, problems) in enumerate(faulty) for p in problems]


def test_changes_after_remapping(spark):
    row = lambda name, flag, pos, mapq=60, cigar="50M": ("a", name, flag, "c" if pos else "*", pos, mapq, cigar)
    table = lambda *rows: spark.createDataFrame(rows, "path string, qname string, flag int, rname string, pos int, mapq int, cigar string")
    before = table(row("stay", 65, 100), row("stay", 129, 300), row("away", 0, 100), row("gone", 0, 9), row("new", 4, 0), row("never", 4, 0),
                   row("turned", 0, 100), row("double", 0, 5), row("double", 0, 6), ("b", "x", 4, "*", 0, 0, "*"))
    after = table(row("stay", 65, 110, 20, "8S42M"), row("stay", 129, 300), row("away", 0, 106), row("gone", 4, 0, 0), row("new", 0, 7), row("never", 4, 0, 0),
                  row("turned", 16, 100), row("double", 0, 5), row("away", 2048, 100))
    found = {(r.path, r.change): (r.n_reads, r.n_confident) for r in align_jobs.remap_changes(before, after).collect()}
    assert found == {("a", "same"): (2, 1), ("a", "moved"): (2, 2), ("a", "lost"): (1, 0), ("a", "gained"): (1, 1), ("a", "unmapped"): (1, 0),
                     ("b", "same"): (0, 0), ("b", "moved"): (0, 0), ("b", "lost"): (0, 0), ("b", "gained"): (0, 0), ("b", "unmapped"): (1, 0)}
    assert len(found) == 10
