"""Near-duplicates, components, fingerprints and token ids against brute force and round trips."""

import os
import random

import pytest
from pyspark.sql import functions as F

from basketflow.llm import bpe, components, simhash, sketch

ODD = [(901, None), (902, ""), (903, " \n"), (904, "one two"), (905, "x" * 50_000), (906, "long text " * 30_000), (904, "one two")]


def _roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chain_star_and_repeats(spark):
    linked = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (200, 201)]
    found = components.connected(spark.createDataFrame([*linked, (None, 3)], "node long, other long"))
    want = {n: r for n, r in _roots({x for pair in linked for x in pair}, linked).items() if n != r}
    rows = found.collect()
    assert {r.node: r.root for r in rows} == want and len(rows) == len(want)
    assert components.connected(spark.createDataFrame([], "node long, other long")).count() == 0


@pytest.mark.parametrize("distance,dense", [(2, 64), (2, 2), (1, 2), (0, 64)])
def test_links_reach_every_near_code(spark, distance, dense):
    rng = random.Random(distance)
    codes = {rng.getrandbits(64) - (1 << 63) for _ in range(60)}
    for code in list(codes)[:30]:
        for _ in range(4):
            codes.add((((code + (1 << 63)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))) - (1 << 63)))
    near = [(a, b) for a in codes for b in codes if a < b and bin((a ^ b) & (2 ** 64 - 1)).count("1") <= distance]
    found = simhash.links(spark.createDataFrame([(c,) for c in codes], "code long"), distance, dense)
    assert _roots(codes, [(r.node, r.other) for r in found.collect()]) == _roots(codes, near)


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = ODD + [(10, text), (11, text.upper()), (12, text + " end"), (13, " ".join(f"v{i}" for i in range(400)))]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    group = {r.doc_id: r.component_id for r in found}
    assert group[10] == group[11] == 10 and group[13] == 13
    assert group[901] == group[902] == group[903] == 901 and group[904] == 904
    assert {r.fingerprint for r in found if r.doc_id == 901} == {"0" * 16}


def test_next_document_and_sketches(spark):
    rng = random.Random(4)
    rows = [(i * i, " ".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 40)))) for i in range(90)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in sketch.next_values(sketch.in_ranges(documents), ["text"]).collect()}
    assert got == {a: text for (a, _), (_, text) in zip(rows, rows[1:] + rows[:1])}
    one = spark.createDataFrame([(5, "x")], "doc_id long, text string")
    assert [r.next_text for r in sketch.next_values(sketch.in_ranges(one), ["text"]).collect()] == ["x"]
    assert sketch.next_values(sketch.in_ranges(one.limit(0)), ["text"]).count() == 0

    pairs = sketch.with_sketch(sketch.with_sketch(spark.createDataFrame(
        [("a b c d e f", "A b c d e g"), ("", None), ("a", ""), ("x y", "x  y")], "a string, b string"), "a", "s"), "b", "t")
    both = [F.col("s"), F.col("t")]
    found = pairs.select(sketch.resemblance(*both), sketch.containment(*both), sketch.shingle_count(F.col("s"))).collect()
    assert [tuple(r) for r in found] == [(1 / 3, 0.5, 2), (1, 1, 0), (0, 0, 1), (1, 1, 1)]


def test_sketches_estimate_and_merge(spark):
    words = [f"w{i}" for i in range(6000)]
    rows = spark.createDataFrame([("g", " ".join(words[:4000])), ("g", " ".join(words[2000:]))], "part string, text string")
    merged = sketch.merge_groups(sketch.with_sketch(rows, "text", "s"), "part", "s").select(sketch.shingle_count(F.col("s"))).first()[0]
    assert abs(merged / 5996 - 1) < 0.3


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_match_the_library_and_decode(spark, ranks):
    rng = random.Random(3)
    signs = "   　​ \n\t\x1c\x85\xa0 'sdtreav019é²Ⅳa,.́日\U0001f600\x00_-"
    rows = ODD + [(i, "".join(rng.choice(signs) for _ in range(rng.randint(0, 30)))) for i in range(400)]
    whole = bpe._encoder(ranks)
    found = bpe.decode(bpe.encode(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string"), ranks), ranks).collect()
    want = sorted((i, whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)
    assert sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in found) == want
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
