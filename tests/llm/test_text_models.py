"""Quality and language models: exact inference, held-out accuracy, and odd rows."""

import itertools

import numpy as np

from basketflow.llm import language, mixing, pages, quality

ODD = [(901, None), (902, ""), (903, "12 34 !!"), (904, "the cat " * 20_000), (905, "the cat"), (905, "the cat")]
ENGLISH = "the cat and the dog of this house went to that town with them"
GERMAN = "der hund und die katze von diesem haus ging nicht zu einer stadt"


def _texts(count):
    """Invented sentences in two languages by id: even ids English, odd ids German."""
    rng = np.random.default_rng(2)
    return [(i, " ".join(rng.choice((ENGLISH, GERMAN)[i % 2].split(), 12)), ("en", "de")[i % 2]) for i in range(count)]


def test_messages_match_enumeration():
    rng = np.random.default_rng(1)
    weights, first, moves = rng.random((40, 3)) + 0.01, rng.random(40) < 0.25, rng.random((3, 3)) + 0.1
    first[0] = True
    alpha, beta = language.forward_backward(weights, first, moves)
    got = alpha * beta / (alpha * beta).sum(1, keepdims=True)
    starts = [*np.flatnonzero(first), 40]
    for a, b in zip(starts, starts[1:]):
        if b - a > 7:
            continue
        total = np.zeros((b - a, 3))
        for labels in itertools.product(range(3), repeat=b - a):
            steps = [moves[p, q] for p, q in zip(labels, labels[1:])]
            total[range(b - a), labels] += np.prod(weights[range(a, b), labels]) * np.prod(steps)
        assert np.allclose(total / total.sum(1, keepdims=True), got[a:b])


def test_language_of_held_out_mixed_and_odd_texts(spark):
    known = spark.createDataFrame(_texts(60), "doc_id long, text string, lang string")
    model = language.train_language(known, steps=80)
    mixed = [(800, f"{ENGLISH} {ENGLISH} {GERMAN}")]
    rows = [(i + 1000, t) for i, t, _ in _texts(90)[60:]] + ODD + mixed
    asked = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    found = language.identify_language(asked, model, spans=True).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i + 1000].lang_pred == lang for i, _, lang in _texts(90)[60:])
    assert [by_id[i].lang_pred for i in (901, 902, 903, 904, 905)] == ["und", "und", "und", "en", "en"]
    assert by_id[901].score == 0 and by_id[904].score > 0.9
    assert [(s.lang, s.n_words) for s in by_id[800].spans][0][0] == "en" and by_id[800].spans[-1].lang == "de"


def test_language_without_training_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train_language(empty)
    assert language.identify_language(empty, model).count() == 0
    assert language.identify_language(spark.createDataFrame(ODD, "doc_id long, text string"), model).count() == len(ODD)


def test_quality_of_held_out_and_odd_texts(spark):
    def text(i):
        return " ".join(w.upper() + "!!" if i % 3 == 0 else w for w in _texts(i + 1)[-1][1].split())
    rows = [(i, text(i)) for i in range(150)]
    documents = spark.createDataFrame(rows + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(100)], "doc_id long, label int")
    found = quality.score_quality(documents, quality.train_quality(documents, labels)).collect()
    assert len(found) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert all((r.score > 0.5) == (r.doc_id % 3 != 0) for r in found if 100 <= r.doc_id < 150)
    assert len({r.score for r in found if r.doc_id == 905}) == 1


def test_quality_without_labels_is_undecided(spark):
    documents = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    model = quality.train_quality(documents, labels)
    assert all(abs(r.score - 0.5) < 0.2 for r in quality.score_quality(documents, model).collect())


def test_symbols_with_marks_are_no_words(spark):
    model = language.LanguageModel(["en"], np.zeros((language.BUCKETS, 1)), np.zeros((1, 1)))
    rows = spark.createDataFrame([(1, "12 \u2764\ufe0f 34"), (2, "a\u0301"), (3, "\u0301")], "doc_id long, text string")
    found = language.identify_language(rows, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "en", "und"]


def test_rates_of_overlapping_domains_are_the_least_change(spark):
    shares = [[0.24, 0.19, 0.19, 0.19, 0.19], [0.19, 0.24, 0.19, 0.19, 0.19], [0.2] * 5]
    members = spark.createDataFrame([(100, m) for m in shares * 20], "tokens long, membership array<double>")
    rate, goal, reached = mixing.fit_rates(members, [0.21, 0.2, 0.197, 0.197, 0.196])
    rates = [r[0] for r in members.select(rate).distinct().collect()]
    assert max(rates) < 2 and abs(sum(reached) / sum(goal) - 1) < 0.01
    # Nothing but the steps' own size keeps like domains from being overshot.
    assert all(abs(a / b - 1) < 0.05 for a, b in zip(reached, goal))


def test_article_headers_and_plain_text_are_kept(spark):
    body = "<p>" + "Some words of a text. " * 20 + "</p>"
    rows = [(1, f"<body><header>Site</header><article><header><h1>Title</h1></header>{body}</article></body>"), (2, "Only &amp; text\n here"), (3, None)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, html string"), pages.train_pages()).orderBy("page_id").collect()
    assert [r.text.split("\n")[0] for r in found] == ["Title", "Only & text here", ""]
    assert pages.extract_text(spark.createDataFrame([], "page_id long, html string"), pages.train_pages(20)).count() == 0
