import base64
import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from seqweave.llm import exact_dedup, simhash, url_filters, warc
from seqweave.llm.components import connected_components
from seqweave.llm.storage import shared_path

DOCS = "doc_id long, text string, digest string, bits long"


def test_exact_dedup_over_two_batches(spark):
    path = shared_path(spark, "index")
    exact_dedup.open_index(spark, "two_batches", path, buckets=4)
    # Made-up texts; the columns digest and bits clash with names used inside.
    first = [(1, "a", "x", 1), (2, "a", None, 2), (3, None, "x", 3), (4, "", "x", 4), (5, "A", "x", 5)]
    got = {r.doc_id: r for r in exact_dedup.add_documents(spark.createDataFrame(first, DOCS), "two_batches").collect()}
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in got.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True)}
    assert got[3].text_sha256 == hashlib.sha256(b"").hexdigest()
    spark.sql("DROP TABLE two_batches")
    exact_dedup.open_index(spark, "two_batches", path, buckets=4)
    second = [(9, "a", None, 0), (8, "new " * 50000, None, 0), (7, "new " * 50000, None, 0)]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.add_documents(spark.createDataFrame(second, DOCS), "two_batches").collect()}
    assert got == {9: (2, 2, False), 8: (8, 2, True), 7: (8, 2, False)}
    assert exact_dedup.add_documents(spark.createDataFrame([], DOCS), "two_batches").count() == 0
    assert spark.table("two_batches").count() == 4


def test_components_match_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for n in sorted(near):
        todo = [] if n in want else [n]
        while todo:
            x = todo.pop()
            if x not in want:
                want[x] = n
                todo += near[x]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(want) and {r.node: r.component for r in got} == want


def plain_fingerprint(text, k=4):
    words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    grams = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints(spark):
    texts = [None, "", " \n\t ", "one", "One TWO three", "a b c d e a b c d", "é\u00a0x ÀB c d e", "w " * 70000, "x\x0by\x0cz q r"]
    got = simhash.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.bits & (2**64 - 1) for r in got} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("max_bits", [1, 4])
def test_trie_join_finds_every_near_pair(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0, 2**64 - 1, 1 << 63, 15, 31}
    while len(values) < 600:
        v = rng.choice(sorted(values)) if rng.random() < .7 else rng.getrandbits(64)
        for _ in range(rng.randrange(9)):
            v ^= 1 << rng.randrange(64)
        values.add(v)
    signed = [v - (v >> 63 << 64) for v in values]
    want = {(min(a, b), max(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    got = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "bits long"), max_bits).collect()
    assert len(got) == len(want) and {(r.a, r.b) for r in got} == want


def test_groups_of_odd_documents(spark):
    rows = [(5, None, "x", 1), (3, "", "x", 1), (9, "some words of a text " * 20, "x", 1), (8, "some words of a text " * 20, None, 1)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in got} == {5: 3, 3: 3, 9: 8, 8: 8}
    assert {r.fingerprint for r in got if r.doc_id in (3, 5)} == {"0" * 16}
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def plain_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in rules:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), rule, verdict))
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_rules(spark):
    urls = [None, "", "no address", "http://A.Example.ORG/es/1", "http://example.org/en/12?x=/es/", "http://example.org/en/2",
            "http://notexample.org/es/", "https://x.com/fr/a", "https://x.com/de/", "https://x.com/de", "https://com/de/#a",
            "ftp://x.net", "http://x.org", "http://x.org?a", "a://b://c.org/", "http://x.com/en/de/", "http://x.org/\nes/", "http://x.org/ÀÉ"]
    urls += urls
    rows = [(i, u, "h", "v") for i, u in enumerate(urls)]
    got = url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string, verdict string"),
                                 url_filters.rule_table(spark, url_filters.CRAWL_RULES)).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: plain_verdict(u, url_filters.CRAWL_RULES) for i, u in enumerate(urls)}
    wild = url_filters.rule_table(spark, [("block", "a.b/x*/end"), ("block", "/ads/")])
    pages = spark.createDataFrame([(1, "http://a.b/x12/end"), (2, "http://a.b/y/end"), (3, "http://q/ads/1")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filters.judge_urls(pages, wild).collect()} == {1: "block", 2: "allow", 3: "block"}


def test_archive_round_trip(spark):
    # Made-up pages, one of which imitates the start of an archive record.
    html = ["", None, "<p>a</p>", "<p>a</p>", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "é\n", "\n", "no end" * 90000, "<p>a</p>"]
    pages = [(i, "http://h.org/a?b" if i % 2 else None, h) for i, h in enumerate(html)]
    path = shared_path(spark, "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    rows = warc.assemble_captures(warc.read_archives(spark, path)).collect()
    assert len(rows) == len(pages)
    last = {(h or "").encode(): i for i, h in enumerate(html)}
    for r in rows:
        page = int(bytes(r.metadata[0].payload).decode().split(":")[1])
        body = (html[page] or "").encode()
        assert len(r.requests) == 1 and r.response.target_uri == pages[page][1]
        assert r.response.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r.response.http_length == len(body)
        if last[body] == page:
            assert r.response.record_type == "response" and bytes(r.response.payload) == body
        else:
            assert r.response.record_type == "revisit" and not r.response.payload and r.response.refers_to
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty := shared_path(spark, "warc"))
    assert warc.assemble_captures(warc.read_archives(spark, empty)).count() == 0


def test_companions_are_linked_both_ways(spark):
    # Made-up records in the styles of several crawlers.
    rows = [("response", "a", ["a1", "a2"]), ("request", "a1", []), ("metadata", "a2", []),
            ("request", "b1", ["b"]), ("revisit", "b", []), ("metadata", "b2", ["b1"]),
            ("response", "c", None), ("request", "lone", []), ("metadata", None, None), ("metadata", None, []),
            ("request", "m1", ["missing"]), ("request", "m2", ["missing"]), ("warcinfo", "i", []),
            ("response", "d", ["both"]), ("response", "e", ["both"]), ("request", "both", [])]
    records = spark.createDataFrame(rows, "record_type string, record_id string, concurrent_to array<string>").selectExpr(
        "*", "'' refers_to", "'' target_uri", "'' payload_digest", "0L http_length", "cast(record_id as binary) payload")
    ids = lambda records: [x.record_id for x in records or []]
    got = [(r.capture_id, r.response is not None, ids(r.requests), ids(r.metadata)) for r in warc.assemble_captures(records).collect()]
    assert sorted(got, key=str) == sorted([
        ("a", True, ["a1"], ["a2"]), ("b", True, ["b1"], ["b2"]), ("c", True, [], []), ("d", True, ["both"], []), ("e", True, ["both"], []),
        ("lone", False, ["lone"], []), (None, False, [], [None]), (None, False, [], [None]), ("m1", False, ["m1"], []), ("m2", False, ["m2"], [])], key=str)


def test_repeated_headers_are_kept(spark):
    lines = ["WARC/1.0", "WARC-Type: response", "WARC-Record-ID: <r>", "WARC-Concurrent-To: <q>", "WARC-Concurrent-To: <m>", "Content-Length: 2", "", "ok", "", ""]
    path = shared_path(spark, "warc")
    spark.createDataFrame([("\r\n".join(lines),)], "value string").write.option("compression", "gzip").text(path)
    [record] = warc.read_archives(spark, path).collect()
    assert record.concurrent_to == ["<q>", "<m>"] and bytes(record.payload) == b"ok"


def test_archived_pages_match_hashlib(spark):
    # Made-up pages with repeated rows and a missing id.
    pages = [(1, "http://h/1", "same"), (2, "http://h/2", "same"), (2, "http://h/2", "same"), (3, None, None), (4, "x", ""), (None, "http://h/5", "é")]
    folder = shared_path(spark, "pages")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    largest = {}
    for page, _, html in pages:
        largest[html or ""] = max((x for x in (largest.get(html or ""), page) if x is not None), default=None)
    want = []
    for page, _, html in pages:
        body, first = (html or "").encode(), largest[html or ""]
        want.append((page, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), *(("response", None) if page == first else ("revisit", first))))
    assert sorted(map(tuple, warc.archived_pages(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_base32(spark):
    got = spark.range(1).select(warc.base32_sha1(F.lit("abc").cast("binary"))).first()[0]
    assert got == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
