import random

import pytest
from pyspark.sql import functions as F

from seqweave.llm import repeats


def plain(docs, size):
    seen, out = set(), {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - size + 1):
            s = data[i:i + size]
            if s in seen:
                gone[i:i + size] = [True] * size
            seen.add(s)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def every_core(texts, size):
    runs = texts.mapInArrow(repeats._run_rows(size), "doc_id long, start long, n long, core long, run long")
    return runs.select("core", F.lit(True).alias("common")).distinct()


@pytest.mark.parametrize("size, common", [(40, None), (100, None), (100, every_core)])
def test_repeats_match_search(spark, monkeypatch, size, common):
    if common:
        monkeypatch.setattr(repeats, "_common_cores", common)
    # Made-up texts with shared passages, copies, edits and repeating patterns.
    rng = random.Random(size)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(6)]
    docs = [(100, None), (101, ""), (102, "short"), (103, "x" * 900), (104, "ab" * 300), (105, "x" * 500 + "y"), (106, "x" * size),
            (107, "x" * (size - 1)), (108, "abc" * 200 + "x" * 300 + "abc" * 200)]
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randrange(40)))]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            a, b = sorted(rng.randrange(len(p)) for _ in range(2))
            at = rng.randrange(len(p))
            parts += [rng.choice([p, p[a:b], p[:at] + "#" + p[at:]]), word()]
        docs.append((i, "".join(parts)))
    docs += [(200 + i, docs[20][1]) for i in range(5)] + [(-3, docs[30][1])]
    frame = spark.createDataFrame([(d, t, "x", 7) for d, t in docs], "doc_id long, text string, run string, start long").repartition(5)
    got = repeats.remove_repeats(frame, size).collect()
    want = plain(docs, size)
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.range(0).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))).count() == 0
