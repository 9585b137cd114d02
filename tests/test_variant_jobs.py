"""Indels, breakpoints, recalibrated qualities and analysis-ready records against plain restatements."""

import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from seqweave.operators import indels

SCALES = ["sf0.001", "odd"]
TURN = str.maketrans("ACGTacgt", "TGCAtgca")


def contigs(root):
    out, name = {}, None
    table = pd.read_parquet(f"{root}/genome_lines.parquet").drop_duplicates(["path", "line_no"]).sort_values(["path", "line_no"])
    for line in table["line"]:
        if line.startswith(">"):
            name = (line[1:].split() or [""])[0]
            out[name] = []
        else:
            out[name].append("".join(line.split()).upper())
    return {k: "".join(v) for k, v in out.items()}


def records(root):
    table = pd.read_parquet(f"{root}/sam_lines.parquet").drop_duplicates(["path", "line_no"])
    for path, line_no, line in table[["path", "line_no", "line"]].itertuples(index=False):
        f = line.split("\t")
        tags = [t.split(":", 1)[0] for t in f[11:]]
        if path.startswith("aln/") and line[0] != "@" and len(f) >= 11 and len(set(tags)) == len(tags):
            rg = next((t[5:] for t in f[11:] if t.startswith("RG:")), "")
            yield dict(path=path, line_no=line_no, qname=f[0], flag=int(f[1]), rname=f[2], pos=int(f[3]), mapq=int(f[4]), seq=f[9], qual=f[10], rg=rg,
                       ops=[(int(n), o) for n, o in re.findall(r"(\d+)([MIDNSHP=X])", f[5])])


def walk(r):
    """(operation, length, genome place from 0, place in the sequence) of every run."""
    g, q = r["pos"] - 1, 0
    for n, o in r["ops"]:
        yield o, n, g, q
        g += n if o in "MDN=X" else 0
        q += n if o in "MIS=X" else 0


def usable(r):
    return r["flag"] & 1796 == 0 and r["pos"] > 0


def informative(r):
    return usable(r) and r["mapq"] > 0 and "*" not in (r["seq"], r["qual"])


def plain_indels(root):
    genome, shown, spans = contigs(root), defaultdict(set), []
    for r in filter(informative, records(root)):
        spans.append((r["path"], r["rname"], r["pos"], r["pos"] - 1 + sum(n for n, o in r["ops"] if o in "MDN=X"), r["line_no"]))
        text = genome.get(r["rname"])
        for o, n, g, q in walk(r):
            if o not in "ID" or text is None:
                continue
            cut, new = (n, "") if o == "D" else (0, r["seq"][q:q + n].upper())
            changed = text[:g] + new + text[g + cut:]
            at = g
            if at == 0 and text[:1] + (changed[1:1 + len(new)]) + text[1 + cut:] == changed:
                at = 1
            while at > 1 and text[:at - 1] + changed[at - 1:at - 1 + len(new)] + text[at - 1 + cut:] == changed:
                at -= 1
            if at > 0:
                shown[r["path"], r["rname"], at, text[at - 1:at + cut], text[at - 1] + changed[at:at + len(new)]].add(r["line_no"])
    out = set()
    for (path, rname, at, ref, alt), lines in shown.items():
        over = {s[4] for s in spans if s[:2] == (path, rname) and s[2] <= at and s[3] >= at + len(ref)}
        out.add((path, rname, at, ref, alt, len(lines), len(lines | over), round(len(lines) / len(lines | over), 9)))
    return out


def test_indels_move_through_long_repeats_and_off_the_first_base(spark):
    unit = "ACGTTGCAGG"
    text = "T" + unit * 900 + "C"
    width = 4096
    tiles = spark.createDataFrame([("c", i, i * width, text[i * width:(i + 1) * width + 512]) for i in range(3)], "contig string, tile long, tstart int, seq string")
    changes = [("c", 8001, 10, ""), ("c", 8001, 0, unit), ("c", 0, 1, ""), ("c", 0, 0, "TT"), ("c", 9001, 1, ""), ("c", 9001, 5, "")]
    table = spark.createDataFrame(changes, "rname string, start int, deleted int, bases string")
    got = {tuple(r)[1:] for r in indels.leftmost(table, tiles).collect()}
    assert got == {(8001, 10, "", 1, unit, "T"), (8001, 0, unit, 1, unit, "T"), (0, 0, "TT", 1, "TT", "T"), (9001, 1, "", 9001, "C", "G")}


def plain_breakpoints(root):
    reads, found = defaultdict(list), defaultdict(set)
    for r in filter(usable, records(root)):
        runs = [(g, q, n) for o, n, g, q in walk(r) if o in "M=X"]
        if runs:
            hard = r["ops"][0][0] if r["ops"][0][1] == "H" else 0
            first, last = hard + runs[0][1], hard + runs[-1][1] + runs[-1][2] - 1
            left, right = (r["rname"], runs[0][0] + 1, "right"), (r["rname"], runs[-1][0] + runs[-1][2], "left")
            if r["flag"] & 16:
                size = sum(n for n, o in r["ops"] if o in "MISH=X")
                first, last, left, right = size - 1 - last, size - 1 - first, right, left
            reads[r["path"], r["qname"], r["flag"] & 192].append((first, last, left, right))
    for (path, qname, _), parts in reads.items():
        parts.sort()
        for a, b in zip(parts, parts[1:]):
            e1, e2 = sorted([a[3], b[2]])
            found[path, e1[0], e1[2], e2[0], e2[2], e1[1], e2[1]].add(qname)
    left, out = set(found), set()
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            x = todo.pop()
            group.add(x)
            near = {y for y in left if y[:5] == x[:5] and abs(y[5] - x[5]) <= 10 and abs(y[6] - x[6]) <= 10}
            left -= near
            todo += near
        best = min(group, key=lambda x: (-len(found[x]), x[5:]))
        out.add((best[0], best[1], best[5], best[2], best[3], best[6], best[4], len(set().union(*(found[x] for x in group)))))
    return out


def plain_qualities(rows, genome):
    evidence, places = [], defaultdict(Counter)
    cycle = lambda r, i: 1 + (len(r["qual"]) - 1 - i if r["flag"] & 16 else i) + (r["ops"][-1 if r["flag"] & 16 else 0][0] if r["ops"] and r["ops"][-1 if r["flag"] & 16 else 0][1] == "H" else 0)
    group = lambda r, q: (r["path"], r["rg"], 2 if r["flag"] & 128 else 1, q)
    for r in filter(informative, rows):
        text = genome.get(r["rname"], "")
        for o, n, g, q in walk(r):
            for i in range(n if o in "M=X" else 0):
                ref, base, level = text[g + i:g + i + 1], r["seq"][q + i].upper(), ord(r["qual"][q + i]) - 33
                if ref and ref in "ACGT" and base in "ACGT" and level > 2:
                    places[r["path"], r["rname"], g + i][base if base != ref else "same"] += 1
                    evidence.append(((r["path"], r["rname"], g + i), group(r, level), cycle(r, q + i), base != ref))
    variant = {p for p, c in places.items() if any(b != "same" and n >= 2 and 5 * n >= c.total() for b, n in c.items())}
    n, m = Counter(), Counter()
    for place, of, at, wrong in evidence:
        if place not in variant:
            for k in (of, (of, at)):
                n[k] += 1
                m[k] += wrong
    out = {}
    for r in rows:
        new = []
        for i, c in enumerate(r["qual"]):
            q = ord(c) - 33
            if r["qual"] != "*" and q > 2:
                of = group(r, q)
                r1 = (m[of] + 100 * 10 ** (-q / 10)) / (n[of] + 100)
                at = of, cycle(r, i)
                q = min(93, max(3, math.floor(0.5 - 10 * math.log10((m[at] + 100 * r1) / (n[at] + 100)))))
                c = chr(33 + q)
            new.append(c)
        out[r["path"], r["line_no"]] = "".join(new)
    return out
