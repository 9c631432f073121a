"""Licence notices in texts, found by ordered signature rules.

A rule is a regular expression over the words of a text, in lower case and joined by
single spaces.  Running hundreds of them over every text would be slow, so only the
surroundings of a few key words are looked at, and there only the rules of that word.
Where detections overlap, the rule with the higher priority wins: what lies within an
accepted detection is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.sources.files import read_table

#: Phrases that always count, by the words that stand in a row.
PHRASES = {"cc-by": ("cc", "by"), "gpl": ("general", "public", "license"), "reserved": ("all", "rights", "reserved")}

#: Licences by label, with an expression for their name.
NAMES = {
    "mit": "mit|expat", "apache-2.0": "apache( software)?( license)?( version)? 2( 0)?", "apache-1.1": "apache( software)?( license)?( version)? 1 1",
    "bsd-2-clause": "(bsd 2 clause|simplified bsd|freebsd)", "bsd-3-clause": "(bsd 3 clause|new bsd|modified bsd|revised bsd)",
    "bsd": "bsd", "isc": "isc", "zlib": "zlib( libpng)?", "unlicense": "unlicense", "wtfpl": "(wtfpl|do what the fuck you want to public)",
    "gpl-2.0": "(gpl ?v?2|gnu general public license( version| v)? ?2)( 0)?", "gpl-3.0": "(gpl ?v?3|gnu general public license( version| v)? ?3)( 0)?",
    "lgpl-2.1": "(lgpl ?v?2 1|gnu lesser general public license( version| v)? ?2 1)", "lgpl-3.0": "(lgpl ?v?3|gnu lesser general public license( version| v)? ?3)( 0)?",
    "agpl-3.0": "(agpl ?v?3|gnu affero general public license( version| v)? ?3)( 0)?", "mpl-2.0": "(mpl|mozilla public license)( version| v)? ?2( 0)?",
    "mpl-1.1": "(mpl|mozilla public license)( version| v)? ?1 1", "epl-1.0": "(epl|eclipse public license)( version| v)? ?1( 0)?",
    "epl-2.0": "(epl|eclipse public license)( version| v)? ?2( 0)?", "cddl-1.0": "(cddl|common development and distribution license)( version 1( 0)?)?",
    "eupl-1.2": "(eupl|european union public licen[cs]e)( v?1 2)?", "artistic-2.0": "(perl )?artistic( license)?( 2( 0)?)?",
    "python-2.0": "(python software foundation|psf)", "ruby": "ruby", "php-3.0": "php( license)?( 3( 01?)?)?", "postgresql": "postgresql",
    "openssl": "openssl", "boost-1.0": "boost( software)?( 1 0)?", "ofl-1.1": "(sil )?(ofl|open font)( license)?( 1 1)?", "ms-pl": "(ms pl|microsoft public)",
    "odbl-1.0": "(odbl|open database)( license)?( 1 0)?", "odc-by": "odc by", "gfdl": "(gfdl|gnu free documentation)",
    "cc0-1.0": "(cc0|cc zero|creative commons zero)( 1 0)?",
}
#: Creative Commons terms by label; each comes in versions.
CREATIVE_COMMONS = {"by": "(by|attribution)", "by-sa": "(by sa|attribution share ?alike)", "by-nd": "(by nd|attribution no ?deriv(ative)?s)",
                    "by-nc": "(by nc|attribution non ?commercial)", "by-nc-sa": "(by nc sa|attribution non ?commercial share ?alike)",
                    "by-nc-nd": "(by nc nd|attribution non ?commercial no ?deriv(ative)?s)"}
VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Ways to state a licence: key word, expression around the name, confidence in per cent.
NOTICES = [("licensed", r"licensed under (the |a )?{}( licen[cs]e)?", 98), ("released", r"released under (the |a )?{}( licen[cs]e)?", 97),
           ("distributed", r"distributed under (the )?(terms of )?(the )?{}( licen[cs]e)?", 96), ("terms", r"(under )?the terms of the {}( licen[cs]e)?", 95),
           ("spdx", r"spdx license identifier {}( only| or later)?", 99), ("license", r"(the )?{} license", 80), ("licence", r"(the )?{} licence", 80)]
#: Notices that name no licence: key words, of which each match has one, expression, label, confidence in per cent.
PLAIN_NOTICES = [
    ("permission", "permission is hereby granted free of charge to any person obtaining a copy", "mit", 97),
    ("permission", "permission to use copy modify and or distribute this software for any purpose", "isc", 95),
    ("redistribution", "redistribution and use in source and binary forms with or without modification are permitted", "bsd", 95),
    ("warranty", "this program is distributed in the hope that it will be useful but without any warranty", "gpl", 90),
    ("domain", "(released into|dedicated to|is in) the public domain", "public-domain", 90),
    ("proprietary", "(confidential and proprietary|proprietary and confidential)", "proprietary", 85),
    ("unauthorized unauthorised", "unauthori[sz]ed (copying|reproduction|use)", "proprietary", 75),
    ("copyright", "copyright( c)? [0-9]{4}", "copyright", 60), ("reserved", "(all|some|no) rights reserved", "rights-notice", 60)]
_WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@cache
def rules() -> dict[bytes, tuple[int, list[tuple[int, str, re.Pattern]]]]:
    """By key word, how far from it a match can reach, in words, and its rules: confidence, which is also the priority, label and expression."""
    names = dict(NAMES)
    for terms, name in CREATIVE_COMMONS.items():
        for version in VERSIONS:
            names[f"cc-{terms}-{version}"] = f"(cc|creative commons) {name}( international)? {version.replace('.', ' ')}"
    made = [(word, notice.format(f"({name})"), label, sure) for label, name in names.items() for word, notice, sure in NOTICES]
    filed: dict[bytes, tuple[int, list[tuple[int, str, re.Pattern]]]] = {}
    for words, expression, label, sure in made + PLAIN_NOTICES:
        for word in words.encode().split():
            reach, own = filed.get(word, (0, []))
            rule = (sure, label, re.compile(rf"(?<![^ ])(?:{expression})(?![^ ])"))
            filed[word] = max(reach, expression.count(" ")), own + [rule]  # nothing repeats, so no match has more spaces
    return filed


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Where the words of a phrase stand in a row: number of the first word, and label."""
    found = []
    for label, phrase in PHRASES.items():
        want, at = [w.encode() for w in phrase], -1
        while True:
            try:
                at = words.index(want[0], at + 1)
            except ValueError:
                break
            if words[at:at + len(want)] == want:
                found.append((at, label))
    return found


def detect(words: list[bytes]) -> list[tuple[int, int, str, int]]:
    """Detections that stay: first word, end, label, confidence in per cent."""
    by_word, hits = rules(), set()
    if by_word.keys().isdisjoint(words):
        return []
    for at, word in enumerate(words):
        if word in by_word:
            reach, own = by_word[word]
            first = max(0, at - reach)
            text = b" ".join(words[first:at + reach + 1]).decode()
            for sure, label, expression in own:
                for m in expression.finditer(text):
                    start = first + text.count(" ", 0, m.start())
                    hits.add((start, start + m[0].count(" ") + 1, label, sure))
    kept: list[tuple[int, int, str, int]] = []
    ends: dict[int, int] = {}  # the furthest end of what is kept, by first word
    longest = max((end - start for start, end, *_ in hits), default=0)
    for hit in sorted(hits, key=lambda h: (-h[3], h[0] - h[1], h)):  # surest first, then longest
        if not any(ends.get(start, 0) >= hit[1] for start in range(hit[0] - longest, hit[0] + 1)):
            kept.append(hit)
            ends[hit[0]] = max(hit[1], ends.get(hit[0], 0))
    return kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of each document, one row for each row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII; ``first_word`` and
    ``last_word`` number the first and last place of a phrase.  ``base_labels`` come
    from phrases, ``labels`` from rules too.  ``score`` is the confidence in the surest
    notice, 0 without any.  A null text has no words.  Other columns are left out.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                words = _WORDS.findall((text or b"").lower())
                places, notices = phrase_places(words), detect(words)
                starts, base = [at for at, _ in places], {label for _, label in places}
                rows.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                             ",".join(sorted(base | {n[2] for n in notices})), max([n[3] / 100 for n in notices] + [0.7] * bool(base), default=0.0)))
            if rows:
                kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
