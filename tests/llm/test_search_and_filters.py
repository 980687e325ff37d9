"""Search, licence notices, page text, URL lists and mixing on small rows with known results."""

import datetime as dt
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from basketflow.llm import licenses, mixing, pages, search, urls
from basketflow.llm.layouts import training_pages


def test_search_matches_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{int(300 ** rng.random())}" for _ in range(9000)]
    texts = {i: " ".join(words[i * 30:i * 30 + rng.randint(1, 60)]) for i in range(290)}
    texts |= {400: None, 420: "", 440: texts[0], 441: texts[0]}
    documents = spark.createDataFrame([(i, t, 1.0) for i, t in texts.items()], "doc_id long, text string, score double")
    found = {}
    for row in search.search(documents, F.col("doc_id") % 20 == 0, k=5, queries_at_once=6).collect():
        found.setdefault(row["query"], {})[row["rank"]] = (row["match"], row["score"])
    bags = {i: Counter((t or "").split()) for i, t in texts.items()}
    spread, mean = Counter(w for bag in bags.values() for w in bag), sum(sum(b.values()) for b in bags.values()) / len(bags)
    for query in (i for i in texts if i % 20 == 0):
        scores = []
        for i, bag in bags.items():
            length = 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean)
            value = sum(math.log(1 + (len(bags) - spread[w] + 0.5) / (spread[w] + 0.5)) * 2.2 * bag[w] / (bag[w] + length)
                        for w in bags[query] if w in bag)
            scores += [(value, i)] * (value > 0)
        want = [value for value, _ in sorted(scores, reverse=True)[:5]]
        got = [found.get(query, {})[rank][1] for rank in sorted(found.get(query, {}))]
        assert len(got) == len(want) and all(abs(a - b) < 1e-3 for a, b in zip(got, want))
    assert [found[0][r][0] for r in (1, 2, 3)] == [0, 440, 441]


def test_queries_scored_together_find_what_each_finds_alone():
    rng = np.random.default_rng(5)
    # Half of the words are frequent enough for the matrix product; the last 500 documents are copies of one.
    held = rng.random((1500, 120)) < np.where(np.arange(120) % 2, 0.3, 0.01)
    held[1000:] = held[0]
    doc, term = np.nonzero(held)
    shard = search.Shard(np.arange(1500)[::-1] * 7, term.astype(np.int64), np.ones(len(term), np.int32), held.sum(1), 18.0)
    rarity = np.linspace(1, 9, 120).astype(np.float32)
    query, asked = np.nonzero(held[990:1010])
    found = search.Shard.best(shard, query, asked, rarity[asked], 20, 10)
    weights = np.zeros(held.shape)
    weights[doc, term] = 2.2 / (1 + 1.2 * (0.25 + 0.75 * held.sum(1)[doc] / 18.0))
    scores = np.round((held[990:1010] * rarity.astype(float)) @ weights.T, 4)
    for i in range(20):
        best = np.lexsort((shard.keys, -scores[i]))[:10]
        assert np.allclose(found[2][found[0] == i], scores[i, best], atol=2e-4)
    # Equal scores rank by smaller key.
    assert found[1][found[0] == 15].tolist() == [i * 7 for i in range(10)]


def test_licence_rules_and_places(spark):
    rules = licenses.signature_rules()
    assert not [(a, b) for a in rules for b in rules if a != b and b.startswith(a)]
    assert all(any(phrase.startswith(opening) for opening in rules) for phrase in licenses.BASE)
    cases = [
        ("Copyright (c) 2020 A. Licensed under the Apache License, Version 2.0.", "apache-2.0,copyright", []),
        ("CC-BY 4.0, cc\nby; All  rights reserved", "cc-by,cc-by-4.0,reserved", [0, 4, 6]),
        ("écc by, general public licenses", "", []),
        ("GNU General Public License, version 3", "gpl,gpl-3.0", [1]),
        ("general public license " * 3000, "gpl", [3 * i for i in range(3000)]),
        ("Released under the MIT License", "mit", []),
        ("", "", []), (None, "", []),
    ]
    rows = spark.createDataFrame([(i, text, "x") for i, (text, *_) in enumerate(cases)], "doc_id long, text string, labels string")
    found = {r.doc_id: r for r in licenses.scan_licenses(rows.union(rows)).collect()}
    for i, (text, labels, places) in enumerate(cases):
        row = found[i]
        assert (row.labels, row.n_base) == (labels, len(places)), text
        assert (row.first_word, row.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))


#: Mentions without "licensed under" or the like, by label; "general public license" adds its own label.
MENTIONS = """
mit: MIT License; License: MIT; SPDX-License-Identifier: MIT; Licence is the MIT
mit-0: MIT No Attribution; SPDX-License-Identifier: MIT-0
apache-1.1: Apache License 1.1
apache-2.0: Apache-2.0; Apache Software License, Version 2.0
apache: Apache License; License: Apache
bsd-2-clause: BSD-2-Clause; Simplified BSD License; FreeBSD License; 2-clause BSD
bsd-3-clause: BSD-3-Clause; New BSD License; Modified BSD License; Revised BSD; three-clause BSD license
bsd-4-clause: BSD 4-Clause; Original BSD License; 4-clause BSD
bsd: BSD License; BSD-style; License: BSD
0bsd: Zero-Clause BSD; 0BSD; BSD Zero Clause License
gpl-2.0: GPLv2; GPL-2.0-only; GNU GPL 2
gpl-3.0: License: GPL-3.0; GPL-3.0; gpl v3 or later
gpl: GPL; GNU GPL; GNU General Public License; General Public License
lgpl-2.1: LGPL-2.1; GNU LGPL 2.1
lgpl-3.0: LGPLv3
lgpl: LGPL; GNU LGPL
agpl-3.0: AGPL-3.0-or-later; GNU AGPL v3
agpl: AGPL
gfdl: GFDL 1.3; Free Documentation License; GNU Free Documentation License
cc-by-sa: Creative Commons Attribution-ShareAlike 4.0; CC Attribution Share Alike
cc-by-nc: Creative Commons BY-NC 4.0; CC Attribution-NonCommercial
cc-by-nd: CC Attribution-NoDerivatives
cc-by-nc-sa: CC Attribution-NonCommercial-ShareAlike 4.0
cc-by-nc-nd: Creative Commons Attribution-NonCommercial-NoDerivs 3.0
cc0: CC0 1.0; CC0; CC-0; Creative Commons Zero v1.0 Universal; Creative Commons CC0
mpl-1.1: MPL 1.1
mpl-2.0: MPL-2.0; Mozilla Public License 2.0
mpl: Mozilla Public License; License: MPL
epl-1.0: EPL-1.0
epl-2.0: EPL 2.0; Eclipse Public License v2
epl: Eclipse Public License; License: EPL
eupl: EUPL; EUPL v1.2; European Union Public Licence
cddl: CDDL; Common Development and Distribution License 1.0
cpl: Common Public License; License: CPL-1.0
cpal: Common Public Attribution License
ms-pl: MS-PL; Microsoft Public License
ms-rl: MS-RL; Microsoft Reciprocal License
artistic-2.0: Artistic License 2.0; License: Artistic-2.0
boost: Boost Software License; SPDX-License-Identifier: BSL-1.0
isc: ISC License; License: ISC
zlib: zlib License; zlib/libpng
unlicense: The Unlicense; License: Unlicense
wtfpl: WTFPL; Do What The Fuck You Want To Public License
ofl: SIL Open Font License; Open Font License 1.1; License: OFL-1.1
odbl: ODbL; Open Database License
odc-by: Open Data Commons Attribution License
pddl: PDDL; Public Domain Dedication and License
bsl: Business Source License 1.1; SPDX-License-Identifier: BUSL-1.1
sspl: SSPL; Server Side Public License v1
openrail: OpenRAIL; Responsible AI License; Open Responsible AI License
"""


def test_licence_names_without_a_lead(spark):
    cases = [(text, label) for label, texts in (line.split(": ", 1) for line in MENTIONS.strip().splitlines()) for text in texts.split("; ")]
    cases += [("An example of simple terms in the EPL, mit 2 Licht", ""), ("Lesser General Public License", "lgpl"), ("Affero General Public License v3", "agpl-3.0"),
              ("Licensed under the terms of the Do What The Fuck You Want To Public License", "wtfpl")]
    rows = spark.createDataFrame([(i, f"{text}.") for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: set(r.labels.split(",")) for r in licenses.scan_licenses(rows).collect()}
    want = {i: {label, "gpl"} if "General Public License" in text else {label} for i, (text, label) in enumerate(cases)}
    assert not [(cases[i], found[i]) for i in want if found[i] != want[i]]


def test_page_text_of_known_layouts(spark):
    model = pages.train_pages()
    source = """<body><div class="cookie-notice">We use cookies</div><ul class=menu><li><a href=x>Home</a><li><a>Shop</a></ul>
      <div class="post-body"><h1>A &amp; B</h1><p>One\n two<p><b>Three</b><div class="ad">Buy</div><p>Four</p></div>
      <section id="comments"><p>I disagree with all of this, and at length.</p></section><script>var a = "<p>no</p>"</script>"""
    rows = spark.createDataFrame([(1, source, "x"), (2, None, "x"), (3, "", "x"), (3, "<nav><a>a</a></nav>", "x")], "page_id long, html string, text string")
    found = pages.extract_text(rows, model).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, "A & B\nOne two\nThree\nFour"), (2, ""), (3, ""), (3, "")]
    right = total = 0
    for text in training_pages(100, seed=77):
        page = pages.parse(text)
        kept = pages._decode(page.parents, model.trees.log_odds(pages._features(page, model.odds)).tolist())
        assert all(kept[page.parents[i]] or not kept[i] for i in range(1, len(kept)))
        right, total = right + sum(a == b for a, b in zip(kept, page.marked)), total + len(kept)
    assert right / total > 0.97


def test_page_text_after_scripts_and_open_heads():
    def blocks(source):
        return [text for _, text in pages.parse(source).blocks]
    for raw in ("<script>for(i=0;i<n;i++){f(i)}</script>", "<STYLE>a<b{}</Style >", "<textarea>1<2</textarea>", "<script src=/a/>x<y</script>",
                "<svg><title/><style>a<b{}</style></svg>", "<noscript><p>no</noscript>", "<script>'</scripts>'</script\n>"):
        assert blocks(f"<body><p>One</p>{raw}<p>Two</p>") == ["One", "Two"], raw
    assert blocks("<html><head><meta charset=utf-8><title>a<b</title><body><p>One</p>") == ["One"]
    assert blocks("<head><title>T</title><link rel=x><p>One<p>Two") == ["One", "Two"]
    assert blocks("<p>One</p><script>var a = 1 < 2") == ["One"]


def test_url_entries_count_only_while_they_last(spark):
    day = dt.date
    events = spark.createDataFrame([
        ("bad.example", True, day(2025, 1, 10)), ("bad.example", False, day(2025, 2, 1)), ("bad.example", True, day(2025, 3, 1)),
        ("ok.example/x", True, day(2025, 1, 1)), (None, True, day(2025, 1, 1))], "value string, listed boolean, day date")
    cases = [("http://www.BAD.example:80/a?b", day(2025, 1, 9), None), ("http://www.bad.example/a", day(2025, 1, 10), "bad.example"),
             ("https://bad.example", day(2025, 2, 1), None), ("https://bad.example", day(2025, 4, 1), "bad.example"),
             ("https://notbad.example", day(2025, 4, 1), None), ("https://ok.example/x/y#z", day(2025, 4, 1), "ok.example/x"),
             ("https://ok.example/xy", day(2025, 4, 1), None), (None, day(2025, 4, 1), None), ("bad.example", None, None), ("", day(2025, 4, 1), None)]
    rows = [(i, url, None if at is None else dt.datetime(at.year, at.month, at.day, 12), "x") for i, (url, at, _) in enumerate(cases)] * 2
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, entry string"), events).collect()
    assert sorted((r.page_id, r.entry, r.blocked) for r in found) == sorted([(i, e, e is not None) for i, (*_, e) in enumerate(cases)] * 2)


def test_mixing_meets_its_targets(spark):
    rows = [(i, ("der und die haus " if i % 4 == 0 else "the and of house ") * 10, "de" if i % 4 == 0 else "en") for i in range(400)]
    rows += [(900, None, None), (901, "", None), (902, "zzz", "de"), (902, "zzz", "de")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    table = mixing.label_words(documents, "lang")
    found = mixing.mix(documents, table, targets=[0.5, 0.5]).collect()
    assert len(found) == len(rows) and all(r.rate >= 0 and abs(sum(r.membership.values()) - 1) < 1e-9 for r in found)
    tokens = {d: sum(r.rate * r.tokens * r.membership[d] for r in found) for d in ("de", "en")}
    assert abs(tokens["de"] / tokens["en"] - 1) < 0.02
    assert all(r.rate >= 1 and r.copies >= 1 for r in mixing.mix(documents, table, targets=[0.5, 0.5], least=1.0).collect())
    empty = documents.limit(0)
    assert mixing.mix(empty, mixing.label_words(empty, "lang")).count() == 0


def test_membership_ignores_case_and_punctuation(spark):
    words = {"es": "el perro de la casa no es grande", "fr": "le chien de la maison est grand", "en": "the dog of this house is big"}
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=9)), lang) for i, lang in enumerate([*words] * 60)]
    table = mixing.label_words(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "lang")
    asked = [(1, "¡PERRO!! GRANDE!!"), (2, "De la maison, (chien)."), (3, "Dog."), (4, "de la de la de la CASA"), (5, "zzz")]
    found = mixing.mix(spark.createDataFrame(asked, "doc_id long, text string"), table).collect()
    assert {r.doc_id: max(r.membership, key=r.membership.get) for r in found if r.doc_id < 5} == {1: "es", 2: "fr", 3: "en", 4: "es"}
    assert all(max(r.membership.values()) > 0.8 for r in found if r.doc_id < 5)
    assert all(abs(x - 1 / 3) < 1e-9 for r in found if r.doc_id == 5 for x in r.membership.values())
