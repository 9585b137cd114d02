import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from seqweave.llm import conversations, lexical_search, packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_planned_windows_cost_the_least():
    rng = random.Random(5)
    for _ in range(300):
        window, unpadded = rng.choice([(8, ()), (8, (4, 2)), (12, (8,))])
        places = list(itertools.accumulate(rng.randrange(1, 6) for _ in range(rng.randrange(1, 10))))
        penalties = [rng.choice([0, 1, 3]) for _ in places]

        def price(cuts):
            total = 0
            for a, b in zip((0, *cuts), cuts):
                if b - a > window:
                    return math.inf
                total += (0 if b - a in unpadded else window - b + a) + penalties[places.index(b)]
            return total

        choices = [(*c, places[-1]) for n in range(len(places)) for c in itertools.combinations(places[:-1], n)]
        found = packing.plan_windows(places, penalties, window, unpadded)
        assert price(found) == min(map(price, choices))


# Made-up texts of odd shape.
TEXTS = [None, "", "One. Two! Three? ", "word " * 5000, "No end here " * 400 + "\nNew line. More.", "é 漢字。   x　 " * 90,
         "x" * 4000, "<|endoftext|> it's we'll 'S 12½ ² \r\n\r\n\t end", "A sentence of some words. " * 300]


def test_packed_pieces_rebuild_every_document(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, sequence_id string")
    rows = packing.pack_documents(docs.repartition(2), RANKS, window=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(TEXTS * 3):
        parts = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in parts]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {r.doc_tokens for r in parts} == {len(ids)}
        assert [r.start for r in parts] == [0, *itertools.accumulate(r.length for r in parts)][:-1]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    padding = sum(0 if n & n - 1 == 0 else 256 - n for n in sequences.values())
    assert padding < 0.05 * sum(sequences.values())
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0


def brute_search(docs, items, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    words = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    all_words = {d: words(t) for d, t in docs}
    n_docs, total = sum(map(bool, all_words.values())), sum(map(len, all_words.values()))
    out = []
    for item, text in items:
        scores = []
        for d, ws in all_words.items():
            m = 50 + 50 * len(ws) * n_docs // total
            score = 0
            for t in set(words(text)) & set(ws):
                df = sum(t in w for w in all_words.values())
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * ws.count(t) // (1000 * ws.count(t) + 20 * m))
            if score:
                scores.append((-score, d))
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("segment", [7, 1 << 13])
def test_search_equals_scoring_every_document(spark, monkeypatch, segment):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", segment)
    rng = random.Random(9)
    vocabulary = ["the", "The", "Σ", "éa", "x1", "zeta", "rare", "of", "and", "mu"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, range(10, 0, -1), k=rng.randrange(n)))
    docs = [(7 * i % 101, text(30)) for i in range(90)] + [(200 + i, "zeta of rare") for i in range(9)] + [(300, None), (301, "")]
    items = [(i, text(9)) for i in range(12)] + [(20, None), (21, "unseen"), (22, "zeta rare rare")]
    found = lexical_search.search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                            spark.createDataFrame(items, "item_id long, text string"), k=5, block_bytes=60)
    assert sorted(map(tuple, found.collect())) == sorted(brute_search(docs, items, 5))


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.search_documents(docs, items).count() == 1


def brute_repair(rows, wrong, most=2):
    """Cheapest edits by trying all of them, with at most ``most`` insertions at a place."""
    best = (math.inf, "", None)
    inserts = [p for n in range(most + 1) for p in itertools.product(["user", "assistant"], repeat=n)]
    options = []
    for (role, text), fault in zip(rows, wrong):
        extra = 5 if fault == "truncated" else 0
        keep = [] if fault in ("blank", "duplicate") else [
            (extra, "K", [(role, text)]), (1 + extra, "R", [("user", text)]), (1 + extra, "R", [("assistant", text)])]
        options += [[(5 * len(p), "I" * len(p), [(r, "") for r in p]) for p in inserts], [(2, "D", []), *keep]]
    options.append([(5 * len(p), "I" * len(p), [(r, "") for r in p]) for p in inserts])
    for choice in itertools.product(*options):
        cost, audit = sum(c for c, _, _ in choice), "".join(a for _, a, _ in choice)
        if (cost, audit) < best[:2]:
            repaired = [row for _, _, part in choice for row in part]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in repaired)):
                best = (cost, audit, repaired)
    return best


def test_repair_finds_the_cheapest_edits():
    rng = random.Random(2)
    for n in (0, 1, 2, 2, 3, 3, 3):
        for _ in range(8):
            # Made-up turns, some of them broken on purpose.
            rows = [(rng.choice(["user", "assistant", "system", "tool", " "]), rng.choice(["Yes.", "No!", "cut", " ", "Why?", "Well"])) for _ in range(n)]
            wrong = conversations.faults(rows)
            assert conversations.repair(rows, wrong) == brute_repair(rows, wrong, 2 if n < 3 else 1)


def test_long_conversations_keep_their_whole_audit():
    rows = [(("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1500)]
    assert conversations.repair(rows, [None] * 1500) == (0, "K" * 1500, rows)


def test_conversations_with_gaps_nulls_and_no_turns(spark):
    # Made-up turns with the faults that the repair looks for.
    turns = spark.createDataFrame([
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "And then"),
        (2, None, None, None), (2, None, "system", "Be kind."), (3, 4, "user", "Why?")], "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r.conv_id: r for r in conversations.repair_conversations(turns, ids).collect()}
    assert sorted(found) == [1, 2, 3, 9]
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 1, 1, 4, "KKDD")
    assert [tuple(t) for t in one.turns] == [("user", "Hi."), ("assistant", "Hello.")]
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].turns) == (0, 1, "DD", [])
    assert (found[3].cost, found[3].audit) == (2, "D")
    assert (found[9].cost, found[9].audit, found[9].turns) == (0, "", [])
    assert conversations.repair_conversations(turns.limit(0)).count() == 0
