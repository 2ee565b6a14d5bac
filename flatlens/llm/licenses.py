"""Finds licence notices in texts with ordered signature rules.

A text is reduced to its words, so punctuation, case and line breaks don't
matter.  Each rule is a regular expression over the words, gated by keywords: it
runs only on texts that hold one of them as a word, which few texts do.  The
rules combine the names of licences with the ways notices are phrased, and a
phrasing has a priority.  Further rules know the wording of common licences that
don't name themselves.  A detection whose words lie within those of another
with at least its priority is dropped, so "GNU Lesser General Public License" is
not also reported as a plain mention of a general public licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flatlens.llm import tables

#: Phrases whose every place is counted, and their labels.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}

#: (label, keywords of the name, name in notices, SPDX short form), as words in lower case.
#: Any text with the name holds one of the keywords; short forms are gated by their own first word.
LICENSES = [
    ("mit", "mit", "mit", "mit"),
    ("mit-0", "mit", "mit no attribution", "mit 0"),
    ("x11", "x11", "x11", "x11"),
    ("isc", "isc", "isc", "isc"),
    ("apache", "apache", "apache(?: software)?", r"apache \d \d"),
    ("gpl", "general", "(?:gnu )?general public", "gpl"),
    ("gpl", "gpl gpl1 gpl2 gpl3 gplv1 gplv2 gplv3", "(?:gnu )?gpl(?:v?[123])?", r"gpl \d \d(?: only| or later)?"),
    ("lgpl", "general", "(?:gnu )?(?:lesser|library) general public", "lgpl"),
    ("lgpl", "lgpl lgpl2 lgpl3 lgplv2 lgplv3", "(?:gnu )?lgpl(?:v?[23])?", r"lgpl \d \d(?: only| or later)?"),
    ("agpl", "affero", "(?:gnu )?affero general public", "agpl"),
    ("agpl", "agpl agpl3 agplv3", "(?:gnu )?agpl(?:v?3)?", r"agpl \d \d(?: only| or later)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation", "gfdl"),
    ("bsd", "bsd", r"(?:(?:new|modified|simplified|revised|original|\d clause) )?bsd(?: \d clause)?", r"(?:0bsd|bsd \d clause)"),
    ("mpl", "mozilla", "mozilla public", "mpl"),
    ("mpl", "mpl", "mpl", r"mpl \d \d"),
    ("epl", "eclipse", "eclipse public", r"epl \d \d"),
    ("edl", "eclipse", "eclipse distribution", "edl"),
    ("cddl", "cddl", "cddl", r"cddl \d \d"),
    ("cddl", "distribution", "common development and distribution", "cddl"),
    ("cpl", "common", "common public", r"cpl \d \d"),
    ("ipl", "ibm", "ibm public", r"ipl \d \d"),
    ("eupl", "eupl", "eupl", r"eupl \d \d"),
    ("eupl", "european", "european union public", "eupl"),
    ("osl", "open", "open software", r"osl \d \d"),
    ("afl", "academic", "academic free", r"afl \d \d"),
    ("artistic", "artistic", "artistic", r"artistic \d \d"),
    ("boost", "boost", "boost software", r"bsl \d \d"),
    ("busl", "business", "business source", r"busl \d \d"),
    ("sspl", "server", "server side public", r"sspl \d \d"),
    ("elastic", "elastic", "elastic", r"elastic \d \d"),
    ("zlib", "zlib", "zlib(?: libpng)?", "zlib"),
    ("libpng", "libpng", "libpng", "libpng(?: 2 0)?"),
    ("openssl", "openssl", "openssl", "openssl"),
    ("php", "php", "php", r"php \d \d+"),
    ("psf", "python", "python(?: software foundation)?", r"(?:psf|python) \d \d"),
    ("ruby", "ruby", "ruby", "ruby"),
    ("perl", "perl", "perl(?: 5)?", "perl"),
    ("tcl", "tcl", "tcl tk", "tcl"),
    ("vim", "vim", "vim", "vim"),
    ("w3c", "w3c", "w3c(?: software)?", "w3c"),
    ("unicode", "unicode", "unicode", "unicode(?: dfs)?(?: 20\\d\\d)?"),
    ("ofl", "font", "(?:sil )?open font", "ofl"),
    ("ofl", "ofl", "(?:sil )?ofl", r"ofl \d \d"),
    ("latex", "latex", "latex project public", "lppl"),
    ("ms-pl", "microsoft", "microsoft public", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal", "ms rl"),
    ("postgresql", "postgresql", "postgresql", "postgresql"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)?(?: open source)?", "ncsa"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware", "beerware", "beerware"),
    ("json", "json", "json", "json"),
    ("cecill", "cecill", "cecill", r"cecill(?: [abc])?(?: \d \d)?"),
    ("odbl", "database", "open (?:data commons open )?database", r"odbl(?: \d \d)?"),
    ("cc0", "cc0", "cc0", r"cc0(?: \d \d)?"),
    ("cc-by", "cc", "cc by", r"cc by \d \d"),
    ("cc-by-sa", "cc", "cc by sa", r"cc by sa \d \d"),
    ("cc-by-nc", "cc", "cc by nc", r"cc by nc \d \d"),
    ("cc-by-nd", "cc", "cc by nd", r"cc by nd \d \d"),
    ("cc-by-nc-sa", "cc", "cc by nc sa", r"cc by nc sa \d \d"),
    ("cc-by-nc-nd", "cc", "cc by nc nd", r"cc by nc nd \d \d"),
    ("cc", "creative", "creative commons(?: [a-z]+){0,4}?", r"cc(?: [a-z]+){1,3} \d \d"),
]

#: First keywords of the names that mean a licence even without that word; "python" or "general public" don't.
ABBREVIATIONS = frozenset("mit isc gpl lgpl agpl bsd mpl cddl eupl ofl unlicense wtfpl cecill cc0 cc creative".split())

#: (label, keyword, wording) of licences whose text doesn't name them.
WORDINGS = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-0", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"
                        "(?: [^ ]+){20,60}? furnished to do so the software is provided as is"),
    ("ncsa", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"
                       "(?: [^ ]+){0,10}? to deal with the software"),
    ("boost", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("unicode", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
                      " is hereby granted provided that"),
    ("bsd", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
                      " is hereby granted the software is"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose"
                             " without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("apache", "basis", "unless required by applicable law or agreed to in writing software distributed under the license is"
                        " distributed on an as is basis"),
    ("apache", "apache", "under (?:the )?apache 2 0"),
    ("zlib", "liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "you just do what the fuck you want to"),
    ("beerware", "beer", "if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("cc0", "deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("artistic", "package", "the intent of this document is to state the conditions under which a package may be copied"),
    ("w3c", "licensee", "by obtaining using and or copying this work you the licensee agree"),
]
WORDING_PRIORITY = 4

_VERSION = r"(?: (?:version |v)?\d+(?: \d+)*)?"
_GIVEN = "(?:licensed|released|distributed|published|available|provided|offered|covered|shared|used)"

#: (priority, phrasing): {name} is a licence's name, {spdx} its short form, {word} "licence" where the name needs it.
PHRASINGS = [
    (5, "spdx licen[sc]e identifier {spdx}"),
    (5, r"(?:opensource|spdx|gnu|apache|creativecommons) org licenses(?: [a-z]+)? {spdx}"),
    (4, _GIVEN + " under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{name}{word}" + _VERSION),
    (3, "{name} licen[sc]e" + _VERSION),
    (2, "licen[sc]e (?:is )?(?:the )?{name}" + _VERSION),
]
TOP_PRIORITY = max(p for p, _ in PHRASINGS)

_WORDS_ONLY = bytes(b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b > 0x7F else 0x20 for b in range(256))


@dataclass(frozen=True)
class Rule:
    """A signature: runs on texts that hold one of ``keywords``; reports ``label``."""

    label: str
    keywords: frozenset[bytes]
    priority: int
    pattern: re.Pattern[bytes]


def _rule(label: str, keywords: list[str], priority: int, pattern: str) -> Rule:
    return Rule(label, frozenset(k.encode() for k in keywords), priority, re.compile(rf"(?<![^ ]){pattern}(?![^ ])".encode()))


def signature_rules() -> list[Rule]:
    """Every licence in every phrasing, and the wordings."""
    rules = [_rule(label, [keyword], WORDING_PRIORITY, wording) for label, keyword, wording in WORDINGS]
    for priority, phrasing in PHRASINGS:
        for label, keywords, name, spdx in LICENSES:
            # A short form starts with a word, or with a choice of words.
            gate = re.findall(r"(?:^|\|)(?:\(\?:)?([a-z0-9]+)", spdx) if "{spdx}" in phrasing else keywords.split()
            word = "(?: licen[sc]e)?" if keywords.split()[0] in ABBREVIATIONS else " licen[sc]e"
            rules.append(_rule(label, gate, priority, phrasing.format(name=f"(?:{name})", spdx=f"(?:{spdx})", word=word)))
    return rules


class Scanner:
    """Applies the rules to one text at a time."""

    def __init__(self, rules: list[Rule] | None = None):
        self._by_keyword: dict[bytes, list[Rule]] = {}
        for rule in signature_rules() if rules is None else rules:
            for keyword in rule.keywords:
                self._by_keyword.setdefault(keyword, []).append(rule)
        self._keywords = frozenset(self._by_keyword) | {p.split()[0] for p in PHRASES}

    def detections(self, words: bytes, keywords: frozenset[bytes]) -> list[tuple[int, int, int, str]]:
        """(start, end, priority, label) of the detections that no other covers, as places in ``words``."""
        rules = {id(rule): rule for k in keywords for rule in self._by_keyword.get(k, ())}
        found = sorted(
            ((*m.span(), rule.priority, rule.label) for rule in rules.values() for m in rule.pattern.finditer(words)),
            key=lambda d: (d[0], -d[1], -d[2], d[3]))
        kept, reach = [], [0] * (TOP_PRIORITY + 1)
        for start, end, priority, label in found:
            # All detections so far start no later, so one that ends no earlier covers this one.
            if end > max(reach[priority:]):
                kept.append((start, end, priority, label))
                reach[priority] = end
        return kept

    def scan(self, text: str) -> tuple:
        """(n_words, n_base, first_word, last_word, base_labels, labels, score) of a whole text."""
        words = text.encode().lower().translate(_WORDS_ONLY).split()  # lowers A-Z only
        keywords = self._keywords.intersection(words)
        if not keywords:
            return len(words), 0, None, None, "", "", 0.0
        line = b" ".join(words)
        places, base = [], set()
        for phrase, label in PHRASES.items():
            at = [m.start() + 1 for m in re.finditer(rb"(?= " + phrase + rb" )", b" " + line + b" ")]
            if at:
                base.add(label)
                places += at
        found = self.detections(line, keywords)
        first, last = (line.count(b" ", 0, at - 1) for at in (min(places), max(places))) if places else (None, None)
        return (len(words), len(places), first, last, ",".join(sorted(base)),
                ",".join(sorted(base | {d[3] for d in found})),
                max((d[2] for d in found), default=0) / TOP_PRIORITY)


_COLUMNS = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
            ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = Scanner()
    for batch in tables.slices(batches):
        columns = list(zip(*[scanner.scan(t.as_py()) for t in batch.column(1)])) or [()] * len(_COLUMNS)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, kind) for c, (_, kind) in zip(columns, _COLUMNS))],
            ["doc_id", *(name for name, _ in _COLUMNS)])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its number of words and the licence notices in its whole text.

    ``n_base`` counts the places of the plain phrases in ``PHRASES``; ``first_word``
    and ``last_word`` are the first and last of them, in words from 0, and NULL
    without any.  ``base_labels`` names those phrases, ``labels`` also what the rules
    found; both are sorted and comma-joined.  ``score`` grows from 0 to 1 with the
    priority of the surest detection.  A NULL or empty text has no words and no
    labels.  Repeated rows and NULL ids are scanned like any other.
    """
    return tables.texts(docs).mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
               "labels string, score double")


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents of ``folder``."""
    return scan_licenses(tables.documents(spark, folder))
