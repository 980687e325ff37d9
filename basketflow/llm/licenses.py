"""Licence notices in texts, found by an ordered table of signature rules, in built-in functions only.

A text becomes lower-case words. Texts without any licence keyword are done at once. In the others
each place where the opening words of rules stand is cut out with the words after it, and only the
rules with that opening try their regular expression on it. Of finds that start together the one of
the highest priority stays, then the longest; a find that lies inside another of no lower priority goes.

The base phrases are counted wherever they stand, inside other finds too. A null or empty text has
no words and no finds. Texts are scanned whole; every input row gives one result row, repeated rows too.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words, in text whose letters A-Z are lower-case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Every rule's match holds one of these or of SHORT, so a text without them needs no further look.
KEYWORDS = ["licen", "under", "reserved", "copyright", "domain", "commons", "general", "apache", "bsd", "gnu", "attribution"]
#: Or a word that starts with one of these, which other words may hold.
SHORT = "cc|[al]?gpl|gfdl|mpl|eu?pl|cddl|ms[^a-z0-9]+[pr]l|wtfpl|odbl|pddl|sspl|openrail|zlib"
#: No rule matches more words than this.
LONGEST = 18
#: Phrases that always count: phrase and label. Each starts with some rule's opening.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licences by name: label | opening words of each plain mention, none the start of another opening | regular expression
#: over words | where there are any, short forms that are clear only after the words of a notice or header.
NAMES = """
mit | mit licen | mit( licen[sc]e)?
mit-0 | mit no | mit no attribution( licen[sc]e)? | mit 0
apache-1.1 | apache | apache (software )?licen[sc]e (version |v ?)?1 1 | apache 1 1
apache-2.0 | apache | apache (software )?(licen[sc]e )?(version |v ?)?2( 0)?
apache | apache | apache (software )?licen[sc]e | apache
bsd-2-clause | bsd 2, simplified bsd, freebsd licen, 2 clause, two clause | (bsd 2 clause|simplified bsd|freebsd|(2|two) clause bsd)( licen[sc]e)?
bsd-3-clause | bsd 3, new bsd, modified bsd, revised bsd, 3 clause, three clause | (bsd 3 clause|new bsd|modified bsd|revised bsd|(3|three) clause bsd)( licen[sc]e)?
bsd-4-clause | bsd 4, original bsd, 4 clause, four clause | (bsd 4 clause|original bsd|(4|four) clause bsd)( licen[sc]e)?
bsd | bsd licen, bsd style | bsd( style)?( licen[sc]e)?
0bsd | zero clause, bsd zero, 0bsd | (zero clause bsd|bsd zero clause|0bsd)( licen[sc]e)?
gpl-2.0 | gnu, general public, gpl | (gnu )?(general public licen[sc]e|gpl) ?(version |v ?)?2( 0)?( only| or later| or any later version)?
gpl-3.0 | gnu, general public, gpl | (gnu )?(general public licen[sc]e|gpl) ?(version |v ?)?3( 0)?( only| or later| or any later version)?
gpl | gnu, general public, gpl | (gnu )?(general public licen[sc]e|gpl)
lgpl-2.1 | gnu, lesser general, lgpl | (gnu )?(lesser general public licen[sc]e|lgpl) ?(version |v ?)?2 1( only| or later)?
lgpl-3.0 | gnu, lesser general, lgpl | (gnu )?(lesser general public licen[sc]e|lgpl) ?(version |v ?)?3( 0)?( only| or later)?
lgpl | gnu, lesser general, library general, lgpl | (gnu )?((lesser|library) general public licen[sc]e|lgpl)
agpl-3.0 | gnu, affero general, agpl | (gnu )?(affero general public licen[sc]e|agpl) ?(version |v ?)?3( 0)?( only| or later)?
agpl | gnu, affero general, agpl | (gnu )?(affero general public licen[sc]e|agpl)
gfdl | gnu, free documentation, gfdl | (gnu )?(free documentation licen[sc]e|gfdl)( (version |v ?)?1 [123]( only| or later)?)?
cc-by-4.0 | creative commons, cc by, cc attribution | (cc|creative commons)( attribution| by)( international)?( licen[sc]e)? 4 0( international)?
cc-by-3.0 | creative commons, cc by, cc attribution | (cc|creative commons)( attribution| by)( licen[sc]e)? 3 0( unported)?
cc-by-sa | creative commons, cc by, cc attribution | (cc|creative commons) (attribution share ?alike|by sa)( [1-4] [05])?
cc-by-nc | creative commons, cc by, cc attribution | (cc|creative commons) (attribution non ?commercial|by nc)( [1-4] [05])?
cc-by-nd | creative commons, cc by, cc attribution | (cc|creative commons) (attribution no ?deriv(ative)?s|by nd)( [1-4] [05])?
cc-by-nc-sa | creative commons, cc by, cc attribution | (cc|creative commons) (attribution non ?commercial share ?alike|by nc sa)( [1-4] [05])?
cc-by-nc-nd | creative commons, cc by, cc attribution | (cc|creative commons) (attribution non ?commercial no ?deriv(ative)?s|by nc nd)( [1-4] [05])?
cc-by | creative commons, cc by, cc attribution | (cc|creative commons) (attribution|by)
cc0 | creative commons, cc0, cc 0 | (creative commons zero|cc0|cc 0|creative commons cc0)( v?1 0)?( universal)?
creative-commons | creative commons | creative commons( licen[sc]e)?
mpl-1.1 | mozilla public, mpl | (mozilla public licen[sc]e|mpl) ?(version |v ?)?1 1
mpl-2.0 | mozilla public, mpl | (mozilla public licen[sc]e|mpl) ?(version |v ?)?2( 0)?
mpl | mozilla public | mozilla public licen[sc]e | mpl
epl-1.0 | eclipse public, epl | (eclipse public licen[sc]e|epl) ?(version |v ?)?1( 0)?
epl-2.0 | eclipse public, epl | (eclipse public licen[sc]e|epl) ?(version |v ?)?2( 0)?
epl | eclipse public | eclipse public licen[sc]e | epl
eupl | european union, eupl | (european union public licen[sc]e|eupl)( (version |v ?)?1 [12])?
cddl | common development, cddl | (common development and distribution licen[sc]e|cddl)( (version |v ?)?1 [01])?
cpl | common public | common public licen[sc]e( (version |v ?)?1 0)? | cpl( 1 0)?
cpal | common public | common public attribution licen[sc]e( (version |v ?)?1 0)? | cpal( 1 0)?
ms-pl | microsoft public, ms pl | microsoft public licen[sc]e|ms pl
ms-rl | microsoft reciprocal, ms rl | microsoft reciprocal licen[sc]e|ms rl
artistic-1.0 | artistic licen | artistic licen[sc]e (version |v ?)?1( 0)? | artistic 1 0
artistic-2.0 | artistic licen | artistic licen[sc]e (version |v ?)?2( 0)? | artistic 2 0
artistic | artistic licen | artistic licen[sc]e
boost | boost software | boost software licen[sc]e( (version |v ?)?1 0)? | bsl 1 0
isc | isc licen | isc( licen[sc]e)?
zlib | zlib licen, zlib libpng | zlib( libpng)?( licen[sc]e)?
unlicense | the unlicen | the unlicense | unlicense
wtfpl | do what, wtfpl | do what the fuck you want to public licen[sc]e|wtfpl
postgresql | postgresql licen | postgresql licen[sc]e | postgresql
python | python software | python software foundation licen[sc]e( version 2)? | python 2 0|psf 2 0
ruby | ruby licen | ruby licen[sc]e | ruby
php | php licen | php licen[sc]e( (version |v ?)?3 01?)? | php 3 01?
openssl | openssl licen | openssl licen[sc]e | openssl
w3c | w3c software | w3c software( notice and)?( document)? licen[sc]e | w3c
ofl | sil open, open font | (sil )?open font licen[sc]e( (version |v ?)?1 1)? | ofl( 1 1)?
odbl | open data, odbl | (open database licen[sc]e|odbl)( (version |v ?)?1 0)?
odc-by | open data | open data commons attribution licen[sc]e | odc by( 1 0)?
pddl | public domain, pddl | public domain dedication and licen[sc]e|pddl( 1 0)?
ogl | open government | open government licen[sc]e( (version |v ?)?[123]( 0)?)? | ogl( uk)?( [123] 0)?
ncsa | university of | university of illinois ncsa open source licen[sc]e | ncsa
afl | academic free | academic free licen[sc]e( (version |v ?)?[123]( [01])?)? | afl( [123] [012])?
osl | open software | open software licen[sc]e( (version |v ?)?[123]( [01])?)? | osl( [123] [01])?
qpl | q public | q public licen[sc]e | qpl( 1 0)?
bsl | business source | business source licen[sc]e( (version |v ?)?1 1)? | busl( 1 1)?|bsl 1 1
sspl | server side, sspl | (server side public licen[sc]e|sspl)( (version |v ?)?1( 0)?)?
elastic | elastic licen | elastic licen[sc]e( 2 0)? | elastic 2 0
openrail | responsible ai, open responsible, openrail | (open )?responsible ai licen[sc]e|openrail
"""
#: What stands before the name in a notice; each goes with every name above.
LEADS = ["licensed under", "released under", "distributed under", "available under", "published under",
         "provided under", "licenced under"]
#: Headers and identifiers that the name follows, by their opening; "license " holds the space that "licensed" lacks.
HEADERS = {"spdx licen": "spdx licen[sc]e identifier"} | {
    f"{word} ": f"{word}( type| name| id| identifier| expression)?( is)?( the)?" for word in ("license", "licence")}
#: Notices without a licence's name: label | opening | regular expression.
NOTICES = """
copyright | copyright c | copyright c [0-9]{4}
copyright | copyright 1 | copyright [0-9]{4}
copyright | copyright 2 | copyright [0-9]{4}
public-domain | public domain | public domain
public-domain | dedicated to | dedicated to the public domain
reserved | some rights | some rights reserved
reserved | all rights | all rights reserved
proprietary | no licen | no licen[sc]e is granted
proprietary | not licen | not licensed for( commercial)? (use|redistribution|reuse)
licensed | licensed under | licensed under( the| a)?( terms of)?
"""


def _lines(table: str) -> list[list[str]]:
    return [[x.strip() for x in line.split(" | ")] for line in table.strip().splitlines()]


def signature_rules() -> dict[str, list[dict]]:
    """By opening words, the rules to try there: ``label``, ``pattern`` and ``priority``."""
    rules: dict[str, list[dict]] = {}
    for label, openings, pattern, *short in _lines(NAMES):
        forms = [(x, pattern, 2) for x in openings.split(", ")]
        named = "|".join([pattern, *short])
        forms += [(lead, f"{lead}( the| a| an)?( terms of( the)?)? ({named})", 3) for lead in LEADS]
        forms += [(opening, f"{header} ({named})", 3) for opening, header in HEADERS.items()]
        for opening, regex, priority in forms:
            rules.setdefault(opening, []).append({"label": label, "pattern": f"^({regex})(?= |$)", "priority": priority})
    for label, opening, pattern in _lines(NOTICES):
        rules.setdefault(opening, []).append({"label": label, "pattern": f"^({pattern})(?= |$)", "priority": 1})
    return rules


def _word_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def scan_licenses(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its finds.

    ``key``, ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start, words from 0), ``base_labels`` and ``labels`` (distinct, sorted,
    comma-joined), ``score`` (how definite the strongest find is, 0 without any) and ``finds``, an
    array of ``(first, last, label, priority)`` in text order.
    """
    upper = "".join(map(chr, range(65, 91)))
    rows = documents.select(F.col(key), F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()).alias("_text"))
    marked = F.col("_text").rlike(f"(?<![a-z0-9])(?:{SHORT})")
    for keyword in reversed(KEYWORDS):
        marked = F.col("_text").contains(keyword) | marked
    rows = rows.select(key, marked.alias("_marked"), F.split("_text", BETWEEN).alias("_parts"))
    # A separator at either end leaves an empty part there.
    before = (F.get("_parts", F.lit(0)) == "").cast("int")
    count = F.greatest(F.size("_parts") - before - (F.element_at("_parts", -1) == "").cast("int"), F.lit(0))
    rows = rows.select(key, count.cast("long").alias("n_words"), F.when(F.col("_marked"), F.slice("_parts", before + 1, count)).alias("_words"))
    rules = signature_rules()
    opening = f"^({'|'.join(rules)})"
    table = F.from_json(F.lit(json.dumps(rules)), "map<string, array<struct<label:string, pattern:string, priority:int>>>")

    numbers = F.when(F.size("_words") > 0, F.sequence(F.lit(0), F.size("_words") - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(numbers, lambda i: F.concat_ws(" ", F.get("_words", i), F.get("_words", i + 1)).rlike(opening))
    rows = rows.withColumn("_places", F.transform(starts, lambda i: F.struct(
        i.alias("first"), F.array_join(F.slice("_words", i + 1, LONGEST), " ").alias("context")))).drop("_words")

    base = F.array(*(F.struct(F.lit(phrase).alias("phrase"), F.lit(label).alias("label")) for phrase, label in BASE.items()))
    stand = F.flatten(F.transform("_places", lambda p: F.transform(
        F.filter(base, lambda b: F.concat(p["context"], F.lit(" ")).startswith(F.concat(b["phrase"], F.lit(" ")))),
        lambda b: F.struct(p["first"].alias("first"), b["label"].alias("label")))))

    def strongest(place: Column) -> Column:
        tried = F.transform(F.coalesce(F.element_at(table, F.regexp_extract(place["context"], opening, 1)), F.array()), lambda r: F.struct(
            r["priority"].alias("priority"), F.regexp_substr(place["context"], r["pattern"]).alias("match"), r["label"].alias("label")))
        sized = F.transform(F.filter(tried, lambda t: t["match"].isNotNull()), lambda t: F.struct(
            t["priority"].alias("priority"), _word_count(t["match"]).alias("size"), t["label"].alias("label")))
        return F.struct(place["first"].alias("first"), F.array_max(sized).alias("find"))

    finds = F.transform(F.filter(F.transform("_places", strongest), lambda x: x["find"].isNotNull()), lambda x: F.struct(
        x["first"].alias("first"), (x["first"] + x["find"]["size"] - 1).alias("last"), x["find"]["label"].alias("label"), x["find"]["priority"].alias("priority")))
    rows = rows.select(key, "n_words", stand.alias("_base"), finds.alias("_finds"))
    # One find starts at a place, so whatever holds a find is among the LONGEST - 1 finds before it.
    outer = F.filter("_finds", lambda f, i: ~F.exists(
        F.slice("_finds", F.greatest(i - LONGEST + 2, F.lit(1)), F.least(i, F.lit(LONGEST - 1))),
        lambda g: (g["last"] >= f["last"]) & (g["priority"] >= f["priority"])))
    rows = rows.withColumn("finds", outer)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    certain = F.coalesce(F.array_max(F.transform("finds", lambda f: f["priority"])), F.lit(0)) / 3
    return rows.select(key, "n_words", F.size("_base").cast("long").alias("n_base"),
                       F.get("_base.first", F.lit(0)).cast("long").alias("first_word"),
                       F.array_max("_base.first").cast("long").alias("last_word"),
                       joined(F.col("_base.label")).alias("base_labels"),
                       joined(F.concat("_base.label", "finds.label")).alias("labels"),
                       F.greatest(certain, F.when(F.size("_base") > 0, 1 / 3).otherwise(0.0)).alias("score"), "finds")
