"""Licence statements in text, found by ordered signature rules.

Every licence name is looked for in several forms, from a machine-readable tag
down to the bare name, and common licence texts are known by their grants and
conditions. A rule runs only on texts that hold its keyword. Where
two detections overlap, one that lies within another of the same or a higher
rank is dropped, so "licensed under the MIT License" is one finding.

Rules read a text as lower-case words joined by one space. A word is a run of
ASCII letters, digits and characters beyond ASCII.

Defined results for odd rows: a null or empty text has no words and no finding;
repeated rows are read one by one; other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that always count, with their labels.
BASE_PHRASES = {
    b"mit license": "mit",
    b"apache license": "apache",
    b"general public license": "gpl",
}

# Label: (keyword, pattern of the name, pattern of its short identifier), as words.
LICENSES = {
    "0bsd": ("0bsd", "zero clause bsd", "0bsd"),
    "afl-3.0": ("academic", "academic free license(?: v(?:ersion)?)?(?: 3 0)?", "afl 3 0"),
    "agpl-3.0": ("affero", "(?:gnu )?affero general public license(?: v(?:ersion)?)?(?: ?3(?: 0)?)?", "agpl(?: ?v?3(?: 0)?)?"),
    "apache-1.1": ("apache", "apache (?:software )?license v(?:ersion )?1 1", "apache 1 1"),
    "apache-2.0": ("apache", "apache (?:software )?license(?: v(?:ersion )?)?(?: ?2(?: 0)?)?", "apache v?2(?: 0)?"),
    "artistic-2.0": ("artistic", "(?:perl )?artistic license(?: 2 0)?", "artistic 2 0"),
    "blueoak-1.0.0": ("oak", "blue oak model license(?: 1 0 0)?", "blueoak 1 0 0"),
    "bsd-2-clause": ("bsd", "(?:simplified|freebsd|2 clause|two clause) (?:bsd )?license", "bsd 2(?: clause)?"),
    "bsd-3-clause": ("bsd", "(?:new|modified|revised|3 clause|three clause) bsd license", "bsd 3(?: clause)?"),
    "bsd": ("bsd", "bsd(?: style)? license", "bsd"),
    "bsl-1.0": ("boost", "boost software license(?: version)?(?: 1 0)?", "bsl 1 0"),
    "busl-1.1": ("business", "business source license(?: 1 1)?", "busl 1 1"),
    "cc0-1.0": ("cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?", "cc0(?: 1 0)?"),
    "cc-by": ("attribution", "creative commons attribution(?: 4 0| 3 0| 2 0)?(?: international| unported)?(?: license)?", "cc by(?: [234] 0)?"),
    "cc-by-sa": ("sharealike", "creative commons attribution sharealike(?: [234] 0)?(?: international| unported)?(?: license)?", "cc by sa(?: [234] 0)?"),
    "cc-by-nc": ("noncommercial", "creative commons attribution noncommercial(?: [234] 0)?(?: international| unported)?(?: license)?", "cc by nc(?: [234] 0)?"),
    "cc-by-nc-nd": ("noderivatives", "creative commons attribution noncommercial noderivatives(?: [234] 0)?(?: international| unported)?(?: license)?", "cc by nc nd(?: [234] 0)?"),
    "cc-by-nc-sa": ("sharealike", "creative commons attribution noncommercial sharealike(?: [234] 0)?(?: international| unported)?(?: license)?", "cc by nc sa(?: [234] 0)?"),
    "cc-by-nd": ("noderivatives", "creative commons attribution noderivatives(?: [234] 0)?(?: international| unported)?(?: license)?", "cc by nd(?: [234] 0)?"),
    "cddl-1.0": ("distribution", "common development and distribution license(?: 1 0)?", "cddl(?: 1 0)?"),
    "cecill-2.1": ("cecill", "cecill(?: free software)? license(?: agreement)?", "cecill(?: 2 1)?"),
    "cpl-1.0": ("common", "common public license(?: 1 0)?", "cpl 1 0"),
    "ecl-2.0": ("educational", "educational community license(?: v(?:ersion)?)?(?: 2 0)?", "ecl 2 0"),
    "epl-1.0": ("eclipse", "eclipse public license(?: v(?:ersion)?)? ?1 0", "epl 1 0"),
    "epl-2.0": ("eclipse", "eclipse public license(?: v(?:ersion)?)?(?: ?2 0)?", "epl 2 0"),
    "eupl-1.2": ("european", "european union public license(?: 1 2)?", "eupl(?: 1 2)?"),
    "gfdl-1.3": ("documentation", "(?:gnu )?free documentation license(?: version)?(?: 1 3)?", "gfdl(?: 1 3)?"),
    "gpl-2.0": ("public", "(?:gnu )?general public license v(?:ersion )?2(?: 0)?", "gpl ?v?2(?: 0)?(?: only| or later)?"),
    "gpl-3.0": ("public", "(?:gnu )?general public license v(?:ersion )?3(?: 0)?", "gpl ?v?3(?: 0)?(?: only| or later)?"),
    "gpl": ("public", "(?:gnu )?general public license", "gpl"),
    "isc": ("isc", "isc license", "isc"),
    "lgpl-2.1": ("lesser", "(?:gnu )?lesser general public license(?: v(?:ersion)?)? ?2 1", "lgpl ?v?2 1"),
    "lgpl-3.0": ("lesser", "(?:gnu )?lesser general public license(?: v(?:ersion)?)?(?: ?3(?: 0)?)?", "lgpl(?: ?v?3(?: 0)?)?"),
    "mit": ("mit", "(?:the )?mit license", "mit"),
    "mit-0": ("attribution", "mit no attribution(?: license)?", "mit 0"),
    "mpl-1.1": ("mozilla", "mozilla public license(?: v(?:ersion)?)? ?1 1", "mpl 1 1"),
    "mpl-2.0": ("mozilla", "mozilla public license(?: v(?:ersion)?)?(?: ?2 0)?", "mpl(?: 2 0)?"),
    "ms-pl": ("microsoft", "microsoft public license", "ms pl"),
    "ncsa": ("illinois", "university of illinois(?: ncsa)? open source license", "ncsa"),
    "odbl-1.0": ("database", "open (?:data commons open )?database license", "odbl(?: 1 0)?"),
    "ofl-1.1": ("font", "(?:sil )?open font license(?: version)?(?: 1 1)?", "ofl 1 1"),
    "osl-3.0": ("open", "open software license(?: v(?:ersion)?)?(?: 3 0)?", "osl 3 0"),
    "postgresql": ("postgresql", "postgresql license", "postgresql"),
    "psf-2.0": ("python", "python software foundation license(?: version 2)?", "psf(?: 2 0)?"),
    "unlicense": ("unlicense", "(?:the )?unlicense", "unlicense"),
    "upl-1.0": ("universal", "universal permissive license(?: v(?:ersion)?)?(?: 1 0)?", "upl 1 0"),
    "wtfpl": ("want", "do what the f[a-z]* you want to public license", "wtfpl"),
    "zlib": ("zlib", "zlib(?: libpng)? license", "zlib"),
    "zpl-2.1": ("zope", "zope public license(?: 2 1)?", "zpl 2 1"),
}

_UNDER = "(?:licensed|released|distributed|available|published|provided) under (?:the |an? )?(?:terms of )?(?:the )?"

# Rank, confidence and pattern of the forms a licence is named in, and what any text with the form holds.
FORMS = (
    (4, 1.0, "spdx license identifier {short}", b"spdx"),
    (3, 0.95, _UNDER + "{name}", b" under "),
    (3, 0.95, _UNDER + "{short}(?: license)?", b" under "),
    (3, 0.9, "(?:subject to|governed by|covered by|permitted by) (?:the )?(?:terms of )?(?:the )?{name}", b" "),
    (2, 0.85, "opensource org licenses? {short}", b"opensource"),
    (2, 0.8, "license(?: id| name| type| expression)? {short}", b"license "),
    (1, 0.6, "{name}", b""),
)

_MIT_GRANT = "permission is hereby granted free of charge"
_MIT_COPY = _MIT_GRANT + " to any person obtaining a copy of this software and associated documentation files the [^ ]*software[^ ]*"
_BSD_GRANT = "redistribution and use in source and binary forms"
_BSD_NAMES = "(?: [^ ]+){1,60}? to endorse or promote products"
_ISC_GRANT = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"

_BY_FSF = "(?:gnu )?{} as published by the free software foundation(?: either)? version {}(?: of the license)?(?: or at your option any later version)?"
_CC = "creativecommons org licenses {}(?: [1234] [05])?"

# Label, keyword and pattern of the notices, grants and conditions by which licences are known without their short names.
# Of two that begin alike the longer one counts, and of two that are equally long the first.
TEXTS = (
    ("mit-0", "hereby", _MIT_COPY + "(?: [^ ]+){1,40}? furnished to do so the software is provided"),
    ("ncsa", "hereby", _MIT_COPY + " to deal with the software"),
    ("bsl-1.0", "hereby", _MIT_GRANT + " to any person or organization obtaining a copy"),
    ("ofl-1.1", "hereby", _MIT_GRANT + " to any person obtaining a copy of the font software"),
    ("mit", "hereby", _MIT_GRANT),
    ("upl-1.0", "hereby", "permission is hereby granted to any person obtaining a copy of this software associated documentation and or data"),
    ("bsd-4-clause", "redistribution", _BSD_GRANT + "(?: [^ ]+){1,90}? all advertising materials mentioning features" + _BSD_NAMES),
    ("bsd-3-clause", "redistribution", _BSD_GRANT + "(?: [^ ]+){1,90}? neither the names? of" + _BSD_NAMES),
    ("bsd-2-clause", "redistribution", _BSD_GRANT + "(?: [^ ]+){1,80}? provided with the distribution this software is provided"),
    ("bsd", "redistribution", _BSD_GRANT),
    ("isc", "hereby", _ISC_GRANT + " provided that"),
    ("0bsd", "hereby", _ISC_GRANT + " the software is provided"),
    ("postgresql", "hereby", "for any purpose without fee and without a written agreement is hereby granted"),
    ("apache-2.0", "apache", "in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0"),
    ("apache-2.0", "hereby", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("gpl-2.0", "foundation", _BY_FSF.format("general public license", "2")),
    ("gpl-3.0", "foundation", _BY_FSF.format("general public license", "3")),
    ("lgpl-2.1", "foundation", _BY_FSF.format("lesser general public license", "2 1")),
    ("lgpl-3.0", "foundation", _BY_FSF.format("lesser general public license", "3")),
    ("agpl-3.0", "foundation", _BY_FSF.format("affero general public license", "3")),
    ("gpl-3.0", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "copyleft", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-3.0", "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("gpl-2.0", "guarantee", "the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gfdl-1.3", "functional", "the purpose of this license is to make a manual textbook or other functional and useful document free"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2.0", "eclipse", "made available under the terms of the eclipse public license(?: v)? 2 0"),
    ("epl-1.0", "eclipse", "made available under the terms of the eclipse public license v1 0"),
    ("cddl-1.0", "development", "subject to the terms of the common development and distribution license"),
    ("ofl-1.1", "worldwide", "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects"),
    ("artistic-2.0", "artistic", "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license establishes the terms under which a given free software package"),
    ("wtfpl", "want", "you just do what the f[a-z]* you want to"),
    ("cc0-1.0", "waive", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc-by", "creativecommons", _CC.format("by")),
    ("cc-by-sa", "creativecommons", _CC.format("by sa")),
    ("cc-by-nd", "creativecommons", _CC.format("by nd")),
    ("cc-by-nc", "creativecommons", _CC.format("by nc")),
    ("cc-by-nc-sa", "creativecommons", _CC.format("by nc sa")),
    ("cc-by-nc-nd", "creativecommons", _CC.format("by nc nd")),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0(?: en)?(?: html| txt)?"),
    ("agpl-3.0", "gnu org", "gnu org licenses agpl 3 0(?: en)?(?: html| txt)?"),
    ("lgpl-3.0", "gnu org", "gnu org licenses lgpl 3 0(?: en)?(?: html| txt)?"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0(?: html| txt)?"),
    ("mpl-2.0", "mozilla org", "mozilla org mpl 2 0"),
    ("bsl-1.0", "boost", "boost org license_? ?1_? ?0 txt"),
)

# A text with none of these holds no licence statement.
GATE = (
    b"licen", b" under ", b"cc0", b"creative", b"attribution", b"hereby", b"redistribution", b"unencumbered", b"liable",
    b"mozilla org", b"you just do", b" or ",
)


@dataclass(frozen=True)
class Signature:
    label: str
    lead: bytes
    keyword: bytes
    rank: int
    confidence: float
    pattern: re.Pattern[bytes]


def _signatures() -> tuple[Signature, ...]:
    whole = lambda text: re.compile(b"(?<![^ ])(?:" + text.encode() + b")(?![^ ])")
    out = [Signature(label, b"", keyword.encode(), 3, 0.95, whole(text)) for label, keyword, text in TEXTS]
    for label, (keyword, name, short) in LICENSES.items():
        for rank, confidence, form, lead in FORMS:
            # An identifier need not contain the keyword of the full name; it follows other words.
            hint = " " + short.split(" ")[0].split("(")[0] if "{short}" in form else keyword
            out.append(Signature(label, lead, hint.encode(), rank, confidence, whole(form.format(name=name, short=short))))
    return tuple(sorted(out, key=lambda s: -s.rank))


SIGNATURES = _signatures()
# A choice of identifiers, such as "MIT OR Apache-2.0", states its licences without any other word.
CHOSEN = [Signature(label, b"", b"", 2, 0.8, re.compile(short.encode())) for label, (_, _, short) in LICENSES.items()]
_ANY = b"(?:" + b"|".join(s.pattern.pattern for s in CHOSEN) + b")(?![^ ])"
_OTHER_CHOICE = re.compile(b" or (?=" + _ANY + b")")
_CHOICE = re.compile(b"(?<![^ ])" + _ANY + b"(?: or " + _ANY + b")+")
LEADS = {s.lead for s in SIGNATURES}
_BASE = re.compile(b"(?<![^ ])(?:" + b"|".join(BASE_PHRASES) + b")(?![^ ])")
# Upper-case ASCII letters become lower case, ASCII characters that are in no word a space.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def detections(words: bytes) -> list[tuple[int, int, Signature]]:
    """Findings (start, end, signature) in joined words that lie in no other of the same or a higher rank."""
    words = words.replace(b"licence", b"license")  # as long, so places stay the same
    found = []
    for choice in _CHOICE.finditer(words) if _OTHER_CHOICE.search(words) else ():
        at = choice.start()
        for part in choice[0].split(b" or "):
            found += [(at, at + len(part), s) for s in CHOSEN if s.pattern.fullmatch(part)]
            at += len(part) + 4
    leads = {lead for lead in LEADS if lead in words}
    for s in SIGNATURES:
        if s.lead in leads and s.keyword in words:
            found += [(*m.span(), s) for m in s.pattern.finditer(words)]
    found.sort(key=lambda d: (d[0], -d[1], -d[2].rank, -len(d[2].label)))
    reach: dict[int, int] = {}  # how far the findings of each rank reach so far
    kept = []
    for start, end, s in found:
        if not any(to >= end for rank, to in reach.items() if rank >= s.rank):
            kept.append((start, end, s))
            reach[s.rank] = max(end, reach.get(s.rank, 0))
    return kept


def scan_text(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, base places, first and last of their words, base labels, all labels, and confidence."""
    plain = (text or "").encode().translate(_TO_WORDS)
    parts = plain.split(b" ")
    n_words = len(parts) - parts.count(b"")
    if not any(g in plain for g in GATE):
        return n_words, 0, None, None, "", "", 0.0
    words = b" ".join(filter(None, parts))
    places, labels, at, index = [], set(), 0, 0
    for m in _BASE.finditer(words):
        index += words.count(b" ", at, m.start())
        at = m.start()
        places.append(index)
        labels.add(BASE_PHRASES[m[0]])
    found = detections(words)
    score = max([s.confidence for _, _, s in found], default=0.6 if places else 0.0)
    return (
        n_words,
        len(places),
        places[0] if places else None,
        places[-1] if places else None,
        ",".join(sorted(labels)),
        ",".join(sorted(labels | {s.label for _, _, s in found})),
        score,
    )


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, n_words, n_base, first_word, last_word, base_labels, labels, score."""
    names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [scan_text(t.as_py()) for t in part.column(1)]
            columns = zip(*rows) if rows else [()] * 7
            yield pa.record_batch([part.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=names)

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string")).mapInArrow(
        batches,
        "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
