import math
import random
import re
from collections import Counter

import pytest

from seqweave.llm import decontamination, mixing, quality


def plain_matches(text, item, threshold=0.8):
    words, wanted = (re.findall(r"\w+", (t or "").lower()) for t in (text, item))
    k = min(5, len(wanted))
    grams = lambda w: Counter(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    width, best = min(len(words), len(wanted)), 0.0
    for s in range(len(words) - width + 1) if wanted else ():
        a, b = grams(words[s:s + width]), grams(wanted)
        if a:
            best = max(best, (a & b).total() / (a | b).total())
    return best if best >= threshold else None


def test_leaks_match_search(spark):
    # Made-up items and documents; some documents hold an item with a changed end or other case.
    rng = random.Random(1)
    words = lambda n: [rng.choice(["red", "Blue", "été", "42", "sky", "run", "of", "the", "low", "high"]) for _ in range(n)]
    items = [(i, " ".join(words(rng.randrange(6, 50)))) for i in range(40)] + [(90, None), (91, "…"), (92, "zebra"), (93, "a b b a c a b b a c a"), (1, "same id twice here now")]
    docs = [(0, None), (1, ""), (2, "a ZEBRA!"), (3, "x a b b a c a b b a c a"), (4, " ".join(items[5][1].split()[:-1]))]
    for d in range(10, 70):
        part = rng.choice(items[:40])[1].split()
        if rng.random() < .6:
            part[rng.choice([0, -1, 1, len(part) // 2])] = "changed"
        docs.append((d, ", ".join(words(rng.randrange(60)) + part + words(rng.randrange(60))).upper()))
    found = decontamination.find_items(spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, item_id int"),
                                       spark.createDataFrame(items, "item_id long, text string"), block_items=20).collect()
    got = {(r.doc_id, r.item_id): r.similarity for r in found}
    want = {(d, i): s for d, t in docs for i, x in items if (s := plain_matches(t, x))}
    assert len(want) > 30 and len(found) == len(got)
    assert {k: round(v, 9) for k, v in got.items()} == {k: round(v, 9) for k, v in want.items()}


@pytest.mark.parametrize("size, changed", [(50, 1), (100, 2), (200, 4), (300, 6)])
def test_leaks_with_replaced_inner_words(size, changed):
    # Made-up items; the copies have inner words replaced by words that no item contains.
    rng = random.Random(size)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(size))) for i in range(40)]
    index = decontamination.ItemIndex(items, 0.8, 20)
    for i, text in items:
        words = text.split()
        for c in range(changed):
            words[(c + 1) * size // (changed + 1)] = f"new{i}x{c}"
        copy = " ".join([*(f"before{n}" for n in range(30)), *words, *(f"after{n}" for n in range(30))])
        assert index.matches(copy)[i][0] == pytest.approx(plain_matches(copy, text))


def mixture_rows():
    rng = random.Random(2)
    sizes = {"big": 300, "mid": 60, "small": 20, None: 30}
    rows = [(s, " ".join(["w"] * rng.randrange(1, 40))) for s, n in sizes.items() for _ in range(n)]
    return [(i, s, t, "x") for i, (s, t) in enumerate([*rows, ("mid", None), ("empty", ""), ("empty", " ")])]


@pytest.mark.parametrize("target", [{"max_repeats": 2.0}, {"entropy": 1.2}, {"max_repeats": 1.5, "budget": 4000}])
def test_mixture_meets_its_target(spark, target):
    rows = mixture_rows()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tokens string").repartition(4)
    got = mixing.mix_sources(docs, **target).collect()
    have, read = Counter(), Counter()
    for _, source, text, _ in rows:
        have[source] += len((text or "").split())
    for r in got:
        read[r.source] += r.tokens
    assert len({(r.doc_id, r["pass"]) for r in got}) == len(got)
    assert read["empty"] == 0 and sum(r.source == "empty" for r in got) == 2
    total = sum(read.values())
    if "max_repeats" in target:
        assert max(read[s] / have[s] for s in have if have[s]) <= target["max_repeats"] + 40 / have["small"]
    if "entropy" in target:
        assert abs(-sum(n / total * math.log(n / total) for n in read.values() if n) - 1.2) < 0.02
    if "budget" in target:
        assert abs(total - 4000) < 4 * 40
    else:
        assert {r.doc_id for r in got} == {r[0] for r in rows}
    half = Counter()
    for r in got:
        half[r.source] += r.tokens * (r.position < 0.5)
    assert all(abs(half[s] - read[s] / 2) <= 41 for s in read)


def test_mixture_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix_sources(docs, max_repeats=2.0).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs)


def test_quality_on_held_out_documents(spark):
    # Made-up prose, shouting and insults.
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 8)))
    rows, labels = [], []
    for i in range(900):
        words, kind = [word() for _ in range(rng.randrange(40, 200))], rng.choice("gggggjt")
        if kind == "j":
            words = [w.upper() + "!!" for w in words]
        if kind == "t":
            words[::15] = ["blockhead"] * len(words[::15])
        rows.append((i, " ".join(words), rng.choice(["en", None]), "s1", "extra"))
        labels.append((i, int(kind != "j"), int(kind == "t")))
    docs = spark.createDataFrame([*rows, (1000, None, None, None, None)], "doc_id long, text string, lang string, source string, quality string")
    seen = spark.createDataFrame([*labels[:500], (3, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(docs, seen)
    got = {r.doc_id: r.accepted for r in quality.score_quality(docs, model).collect()}
    right = sum(got[i] == (q == 1 and t == 0) for i, q, t in labels[500:])
    assert len(got) == 901 and right >= 0.98 * len(labels[500:])
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, ok in got.items() if ok}
    assert quality.fit_quality(docs, seen.limit(5)) is None
    assert quality.keep_good(docs, None).count() == 901


def test_quality_learns_rare_insults():
    # Made-up words; one insult is common, the other is in 10 of 3,000 labelled documents.
    rng = random.Random(5)
    row = lambda *extra: (quality.content_features(" ".join([*(f"w{rng.randrange(400)}" for _ in range(60)), *extra])),
                          quality.metadata_features("", "en", "s1"))
    labelled = [(*row(*(["dolt"] if i % 300 == 7 else ["blockhead"] if i % 10 == 3 else [])), int(i % 300 != 7 and i % 10 != 3)) for i in range(3000)]
    (content, _), _ = quality.co_train(labelled, [])
    assert all(content.score(row("dolt")[0]) < 0 < content.score(row()[0]) for _ in range(20))
