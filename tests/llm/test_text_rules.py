"""Quality rules, personal data, licences and languages against plain definitions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from reelpulse.llm.langid import UNKNOWN, fit_models, identify_languages
from reelpulse.llm.licenses import SIGNATURES, scan_licenses, scan_text
from reelpulse.llm.pii import (
    KINDS,
    OTHER,
    PIECE,
    SpanField,
    _segments,
    base_spans,
    find_personal_data,
    luhn,
    mask_personal_data,
    personal_spans,
    trained_field,
)
from reelpulse.llm.quality import passing_documents, quality_verdicts

PROSE = "the people of the town went to the river and sat in the shade of an old tree"


def plain_measures(text: str | None) -> tuple:
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for k, w in enumerate(windows):
        if often[w] > 1:
            covered.update(range(k, k + 8))
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_their_definition(spark, odd_docs, no_docs):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a ", "b ", "c\n", "a b c d e f g h ", "#", "\x0b", "é "], k=40)) for _ in range(150)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for docs in (made, odd_docs):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in quality_verdicts(docs).collect():
            got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert got == plain_measures(texts[r.doc_id])
            assert r.base_failed == (got[0] < 20 or 100 * got[4] > 30 * got[0])
            assert not (r.base_failed and r.kept)
    kept = passing_documents(odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5}
    assert quality_verdicts(no_docs).count() == 0


def test_clean_text_of_many_languages_is_kept(spark):
    texts = [
        "Весной река поднялась выше обычного, и жители деревни несколько дней переносили вещи из нижних домов на холм, "
        "где стояла старая школа с широкими окнами и большим садом вокруг.",
        "Το πρωί ο ήλιος φώτισε το λιμάνι και οι ψαράδες γύρισαν με τις βάρκες τους, ενώ τα παιδιά έτρεχαν στην ακτή "
        "και φώναζαν στους γονείς τους να έρθουν κοντά.",
        "Wiosną rzeka podniosła się wyżej niż zwykle i mieszkańcy wsi przez kilka dni nosili rzeczy na wzgórze, na którym "
        "stoi stara szkoła, bo nie chcieli niczego stracić.",
        " ".join(f"qx{k}zv" for k in range(40)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.broken_rules for r in quality_verdicts(docs).orderBy("doc_id").collect()] == [[], [], [], ["stop_words"]]


def plain_base_spans(text: str) -> list:
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        out += [("ip", *m.span())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        out += [("card", *m.span())] if 16 <= len(digits) <= 19 and luhn(digits) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        out += [("phone", *m.span())] if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15 else []
    return out


def test_exact_personal_data(odd_docs, no_docs):
    rng = random.Random(11)
    parts = ["a", "b@", ".", "@c.de", "1", "12", "255", "256", "+1", " ", "-", "(", "é", "4111111111111111"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 20)))
        assert base_spans(text) == plain_base_spans(text)
    assert find_personal_data(odd_docs).count() == odd_docs.count()
    assert find_personal_data(no_docs).count() == 0


def test_the_field_adds_spans_and_masks_them(spark):
    # Made-up addresses and numbers.
    texts = {
        "write to jo at mail dot example dot com soon": "jo at mail dot example dot com",
        "call (017) 555-0188 after noon": "(017) 555-0188",
        'the token = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f" was used': "9c8b45435718dcc700c184a7e303cdc64c6a8f7f",
    }
    for text, secret in texts.items():
        base, added = personal_spans(text, trained_field())
        assert not base and [text[a:b] for _, a, b in added] == [secret]
    for text in (PROSE, "in 2024 it cost 12.50 for 3 of 4", "version 1.2.3 of page 17"):
        assert personal_spans(text, trained_field()) == ([], [])
    docs = spark.createDataFrame([(1, "to a.b@c.de, thanks"), (2, None)], "doc_id long, text string")
    assert [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()] == ["to [email], thanks", None]


def test_the_field_finds_the_best_of_all_labellings():
    """Against a search through every way to cut and label short texts, also with other weights between labels."""
    rng, trained = random.Random(3), trained_field()
    field = SpanField()
    field.weights = trained.weights
    parts = ["call", "017", "555-0188", "jo", "at", "dot", "example", "com", "token", "a1b2c3d4e5f6a7b8c9d0", "@x", "7", "12.5"]
    for turn in range(150):
        field.next = trained.next + (turn % 3) * np.random.default_rng(turn).normal(size=trained.next.shape)
        text = " ".join(rng.choices(parts, k=6))
        pieces = [m.span() for m in PIECE.finditer(text)]
        starting = defaultdict(list)
        for first, end, start, stop, features in _segments(text, pieces):
            starting[first].append((end, start, stop, field.scores(features)))

        def best(at: int, before: int) -> tuple[float, list]:
            if at == len(pieces):
                return 0.0, []
            value, rest = best(at + 1, OTHER)
            ways = [(value + field.next[before, OTHER], rest)]
            for end, start, stop, scores in starting[at]:
                for kind in range(OTHER):
                    value, rest = best(end, kind)
                    ways.append((value + scores[kind] + field.next[before, kind], [(KINDS[kind], start, stop), *rest]))
            return max(ways, key=lambda w: w[0])

        best = cache(best)
        assert field.decode(text, pieces) == best(0, OTHER)[1]


def test_the_field_sees_personal_data_whole_wherever_it_lies():
    # Made-up secrets and a made-up number.
    secret, field = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f", trained_field()
    for distance in range(40, 91):
        gap = ("so it went on and on " * 5)[: distance - 1] + " "
        for cue, data in (('token = "', secret), ("call ", "(017) 555-0188"), ("write to ", "jo at mail dot example dot com")):
            text = f"it was 7 {gap}{cue}{data}\" and so on"
            assert data in [text[a:b] for _, a, b in personal_spans(text, field)[1]]
    dense = "".join(f'{k} of them, key = "{secret}" ' if k % 9 == 0 else f"{k} of them, " for k in range(600))
    assert [dense[a:b] for _, a, b in personal_spans(dense, field)[1]] == [secret] * 67
    long = "".join(random.Random(4).choices("0123456789abcdef", k=200))
    assert personal_spans(f'the token = "{long}" was used', field) == ([], [("secret", 13, 213)])


def test_licences(odd_docs, no_docs):
    assert len(SIGNATURES) > 200
    assert scan_text("Under the MIT  license; or: MIT-License") == (7, 2, 2, 5, "mit", "mit", 0.6)
    found = scan_text("Licensed under the Apache License, Version 2.0. SPDX-License-Identifier: GPL-3.0-only")
    assert found[4:] == ("apache", "apache,apache-2.0,gpl-3.0", 1.0)
    assert scan_text("GNU Lesser General Public License")[4:6] == ("gpl", "gpl,lgpl-3.0")
    assert scan_text(None) == (0, 0, None, None, "", "", 0.0)
    assert scan_licenses(odd_docs).count() == odd_docs.count() and scan_licenses(no_docs).count() == 0


def test_licences_equal_their_definition():
    rng, phrases = random.Random(8), {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    parts = ["MIT", "mit", "license", "License", "apache", "general", "public", "é", " ", ", ", "\n", "x", "-", " or "]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(k, label) for k in range(len(words)) for p, label in phrases.items() if words[k : k + len(p.split())] == p.split()]
        at, labels = [k for k, _ in places], sorted({label for _, label in places})
        got = scan_text(text)
        assert got[:5] == (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(labels))
        assert set(labels) <= set(got[5].split(",")) and 0 <= got[6] <= 1


def test_licences_in_package_files_and_notices():
    texts = {
        "license: MIT": "mit",
        '"license": "Apache-2.0"': "apache-2.0",
        "MIT Licence": "mit",
        "MIT OR Apache-2.0": "apache-2.0,mit",
        "license = BSD-3-Clause or ISC or Zlib": "bsd-3-clause,isc,zlib",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.": "gpl,gpl-3.0",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    }
    assert {t: scan_text(t)[5] for t in texts} == texts
    assert scan_text("Take it or leave it, now or later, under cover or not.")[5:] == ("", 0.0)


def test_licences_by_identifier_and_by_their_texts():
    texts = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "Licensed under MIT": "mit",
        "Released under the GPLv3.": "gpl-3.0",
        "distributed\nunder the terms of the BSD-3-Clause license": "bsd-3-clause",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "bsl-1.0",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Redistribution and use in source and binary forms are permitted if: 3. Neither the name of the owner nor "
        "the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the notice appears in all copies.": "isc",
    }
    assert {t: scan_text(t)[5:] for t in texts} == {t: (label, 0.95) for t, label in texts.items()}
    for text in (PROSE, "He went under with the ship.", "Er ging mit der Lizenz under MIT nach Hause."):
        assert scan_text(text)[5:] == ("", 0.0)


@pytest.fixture()
def labelled(spark):
    rng = random.Random(2)
    english, german = ["the", "water", "would", "thing", "which"], ["der", "nicht", "schön", "wasser", "durch"]
    rows = [(" ".join(rng.choices(w, k=30)) + f" {n}", name) for n in range(80) for name, w in (("en", english), ("de", german))]
    return spark.createDataFrame(rows, "text string, lang string")


def test_languages(spark, labelled, odd_docs, no_docs):
    models = fit_models(labelled)
    texts = ["which thing would the water", "durch das schöne wasser", None, "", "123 !?", "WATER which"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r for r in identify_languages(docs, models).orderBy("id").collect()]
    assert [r.lang for r in got] == ["en", "de", UNKNOWN, UNKNOWN, UNKNOWN, "en"]
    assert all(0 <= r.score <= 1 for r in got)
    assert identify_languages(odd_docs, models).count() == odd_docs.count()
    assert identify_languages(no_docs, models).count() == 0
    nothing = fit_models(labelled.where("false"))
    assert {r.lang for r in identify_languages(docs, nothing).collect()} == {UNKNOWN}

