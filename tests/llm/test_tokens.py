import os
import random

import numpy as np
import pytest

from seqweave.llm import token_shards, token_trees
from seqweave.llm.storage import shared_path

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Made-up texts of odd shape.
TEXTS = [None, "", " ", "one", "it's  ten\n\n 10 wörter, ok?", "a " * 3000, "x" * 5000, "don't 'll " * 400, " é 漢字 !!! " * 300]


def test_tree_counts_follow_random_edits():
    encoding = token_shards.load_encoding(RANKS)
    count = lambda s: len(encoding.encode_ordinary(s))
    rng = random.Random(3)
    piece = lambda: "".join(rng.choice(["a", "It", "'", "'ll", "s", " ", "  ", "\n", "7", "é", "!", " word", " of", "_", "²", "ª"]) for _ in range(rng.randrange(60)))
    for _ in range(40):
        text = "".join(piece() for _ in range(rng.randrange(120)))
        ends, tree = token_trees.build(text, count)
        assert token_trees.total(tree) == count(text)
        for _ in range(12):
            a = rng.choice([rng.randrange(len(text) + 1), rng.choice(ends or [0]) + rng.randrange(-2, 3)])
            b = a + rng.choice([0, 1, 3, rng.randrange(900)])
            old = text
            text, ends, tree, again = token_trees.edit(text, ends, tree, a, b, new := rng.choice(["", piece(), piece() * 30]), count)
            a, b = min(max(a, 0), len(old)), min(max(b, a, 0), len(old))
            assert text == old[:a] + new + old[b:]
            assert token_trees.total(tree) == count(text)
            assert (ends[-1] if ends else 0) == len(text)
            assert tree == token_trees._sums([count(text[x:y]) for x, y in zip([0, *ends], ends)])


def test_small_edit_counts_little(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, "word " * 20000])], "doc_id long, text string, tokens string")
    counted = token_trees.count_tokens(docs, RANKS)
    edited = token_trees.apply_edits(counted.selectExpr(
        "*", "if(doc_id = 3, null, array(struct(5 as start, 7 as stop, 'new' as new), struct(900 as start, 2 as stop, string(null) as new))) as edits"), RANKS)
    encoding = token_shards.load_encoding(RANKS)
    rows = edited.collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r.tokens == len(encoding.encode_ordinary(r.text))
    assert max(r.recounted for r in rows if r.doc_id == len(TEXTS)) < 4000


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation(size):
    slots = [token_shards.permuted(np.arange(size), size, key) for key in (0, 1, 2**40)]
    assert all(sorted(s.tolist()) == list(range(size)) for s in slots)
    assert size < 17 or len({tuple(s.tolist()) for s in slots}) == 3


def test_shards_hold_every_token_in_slot_order(spark):
    texts = [*TEXTS, *(f"text {i} " * i for i in range(200))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, slot int").repartition(3)
    path, length, shard_rows = shared_path(spark, "shards"), 64, 100
    index = token_shards.write_shards(docs, path, RANKS, length, shard_rows).collect()
    files = {int(r.path.split("shard=")[1].split("/")[0]): bytes(r.content) for r in spark.read.format("binaryFile").option(
        "recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path).collect()}
    assert sorted(files) == list(range(-(-len(index) // shard_rows)))
    assert sorted(r.slot for r in index) == list(range(len(index)))
    encoding, got = token_shards.load_encoding(RANKS), {}
    want = {i: [*encoding.encode_ordinary(t or ""), 50256] for i, t in enumerate(texts)}
    for r in index:
        stride = (length + 1) * 2
        row = token_shards.read_rows(files[r.shard][r.offset:r.offset + stride], length)[0].tolist()
        assert all(t == 50256 for t in row[r.n_tokens:])
        got[r.slot] = row[:r.n_tokens]
        assert 0 < len(r.doc_ids)
    assert sum(map(len, got.values())) == sum(map(len, want.values()))
    assert sorted(t for row in got.values() for t in row) == sorted(t for row in want.values() for t in row)
    assert {d for r in index for d in r.doc_ids} == set(want)
    assert token_shards.write_shards(docs.limit(0), shared_path(spark, "shards"), RANKS).count() == 0
