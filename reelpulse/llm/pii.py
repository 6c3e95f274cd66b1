"""Personal data in text: exact patterns, widened by a semi-Markov conditional random field.

Four kinds (email, ip, card, phone) have an exact definition; those spans are
always reported. The field then reads the text around whatever digits and at
signs are left. It scores whole candidate segments of up to ``MAX_PIECES``
blank-separated pieces and picks boundaries and kinds together, so that it also
finds phone numbers without a country code, spelled-out addresses and secrets.
Text without a digit, an at sign or a cue word can hold no candidate and costs
one scan.

Defined results for odd rows: a null text is an empty one and holds nothing;
repeated rows are read one by one; other columns of the input are ignored.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
OTHER = len(KINDS)  # label of a piece that is no personal data

# The starts of email names are found from the at sign, digit runs are read from their first digit.
_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_NAME = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The check that card numbers pass."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        if host := _EMAIL_HOST.match(text, at):
            start = at
            while start > done:  # back to the first character of the name, in growing steps
                step = max(done, start - max(64, at - start))
                outside = [m.end() for m in _NOT_NAME.finditer(text, step, start)]
                start = outside[-1] if outside else step
                if outside:
                    break
            if start < at:
                yield start, host.end()
                done = host.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[Span]:
    """Spans of the four exact kinds, by kind and then by start; ends are exclusive."""
    found: list[Span] = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NO_DIGIT.sub("", m[0])
            if len(digits) <= 19 and len(digits) >= 16 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


# --- the field: pieces, candidate segments and their features -----------------

MAX_PIECES = 7
MARGIN = 80  # characters that the field reads before and after every anchor, up to the next blank
PIECE = re.compile(r"[^\s=:\"']+")
_BLANK = re.compile(r"\s")
CUES = {
    "secret": {"token", "password", "passwd", "secret", "key", "apikey", "api_key", "pwd"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "cell"},
    "card": {"card", "visa", "credit"},
    "ip": {"ip", "host", "server", "address"},
    "email": {"mail", "email", "contact", "write"},
}
_CUE_OF = {word: kind for kind, words in CUES.items() for word in words}
_ANCHOR = re.compile(r"[0-9@]| at [a-z0-9-]+ dot (?:[A-Za-z0-9-]+ dot )*[A-Za-z0-9-]*|\b(?:password|passwd|secret|token)\b")
_EDGE = ".,;!?<>[]{}|"
_SHAPE = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
_SPELLED = re.compile(r"[A-Za-z0-9._-]+ at [A-Za-z0-9-]+( dot [A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"\+?[(]?[0-9][0-9 ().-]*[0-9]")
_SECRET = re.compile(r"[A-Za-z0-9_+/=-]{8,}")


def _features(span: str, before: str) -> list[str]:
    """Names of what holds for a whole segment; ``before`` is the piece that precedes it."""
    digits = sum(c.isdigit() for c in span)
    out = ["bias", f"digits{min(digits, 20) // 2}", f"cue_{_CUE_OF.get(before.lower().strip('(.,'), '')}"]
    if _NUMBER.fullmatch(span):
        out += ["number", f"groups{min(len(re.findall('[0-9]+', span)), 5)}"]
        out += ["area"] if re.match(r"\+?[0-9 ]*[(][0-9]+[)]", span) else []
        out += ["luhn"] if digits >= 13 and luhn(_NO_DIGIT.sub("", span)) else []
        if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", span):
            out += ["quad" if all(int(p[:9]) <= 255 for p in span.split(".")) else "large_quad"]
        out += ["date"] if re.fullmatch(r"(19|20)?[0-9]{2}[-.][0-9]{1,2}[-.][0-9]{1,4}", span) else []
        out += ["plus"] if span[0] == "+" else []
    elif _SPELLED.fullmatch(span):
        out.append("spelled_address")
    elif "@" in span:
        name, _, host = span.partition("@")
        out.append("address" if name and "@" not in host and "." in host[1:-1] else "at_sign")
    elif _SECRET.fullmatch(span):
        switches = len(_SHAPE.findall(span))
        out += ["one_word", f"switches{min(switches, 12) // 3}", f"size{min(len(span), 40) // 8}"]
        out += ["mixed"] if digits and digits < len(span) else []
    else:
        out += ["loose", "blank"] if " " in span else ["loose"]
    return out


def _segments(text: str, pieces: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, list[str]]]:
    """Candidates (first piece, end piece, start, end, features) of a stretch of text, by first piece."""
    for i, (start, _) in enumerate(pieces):
        while start < pieces[i][1] and text[start] in _EDGE:
            start += 1
        before = text[slice(*pieces[i - 1])] if i else ""
        for j in range(i, min(i + MAX_PIECES, len(pieces))):
            end = pieces[j][1]
            while end > start and text[end - 1] in _EDGE:
                end -= 1
            span = text[start:end]
            # Several pieces make sense together as a number or a spelled-out address only.
            if end - start < 4 or j > i and not (_NUMBER.fullmatch(span) or _SPELLED.fullmatch(span)):
                continue
            if j == i and span.isalpha():
                continue
            yield i, j + 1, start, end, _features(span, before)


class SpanField:
    """Weights of the segment features and of neighbouring labels, and the search for the best labelling."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.next = np.zeros((OTHER + 1, OTHER + 1))

    def scores(self, features: list[str]) -> np.ndarray:
        zero = np.zeros(OTHER)
        return np.sum([self.weights.get(f, zero) for f in features], axis=0)

    def decode(self, text: str, pieces: list[tuple[int, int]]) -> list[Span]:
        """The labelling with the highest total score; segments are at most ``MAX_PIECES`` long."""
        best = np.full((len(pieces) + 1, OTHER + 1), -np.inf)
        best[0, OTHER] = 0
        # Per end and label: first piece of the last segment, label before it, its start and end in the text.
        back = np.zeros((len(pieces) + 1, OTHER + 1, 4), dtype=np.int64)
        done = 0

        def go_on(to: int) -> None:
            nonlocal done
            for done in range(done + 1, to + 1):
                previous = best[done - 1] + self.next[:, OTHER]
                best[done, OTHER], back[done, OTHER, :2] = previous.max(), (done - 1, previous.argmax())

        # A segment that scores less than this loses to the same pieces without a label, whatever lies around it.
        gain = self.next[:, :OTHER] - self.next[:, OTHER:]
        after = (self.next[:OTHER] - self.next[OTHER]).max(axis=1)
        least, plain = -gain.max(axis=0) - np.maximum(after, 0), self.next[OTHER, OTHER]
        some = False
        for first, end, start, stop, features in _segments(text, pieces):
            scores = self.scores(features)
            if (scores >= least + (end - first - 1) * plain).any():
                some = True
                go_on(first)
                ways = best[first][:, None] + self.next[:, :OTHER]
                total = ways.max(axis=0) + scores
                for kind in np.flatnonzero(total > best[end, :OTHER]):
                    best[end, kind], back[end, kind] = total[kind], (first, ways[:, kind].argmax(), start, stop)
        if not some:
            return []
        go_on(len(pieces))
        at, label, found = len(pieces), int(best[-1].argmax()), []
        while at:
            first, before, start, stop = back[at, label].tolist()
            if label != OTHER:
                found.append((KINDS[label], start, stop))
            at, label = first, before
        return found[::-1]

    def learn(self, text: str, pieces: list[tuple[int, int]], gold: list[Span], rate: float) -> None:
        """One gradient step on the log-likelihood of a labelled stretch of text."""
        n = len(pieces)
        scored = [(s, self.scores(s[4])) for s in _segments(text, pieces)]
        ahead = np.full((n + 1, OTHER + 1), -np.inf)
        ahead[0, OTHER] = 0
        behind = np.full((n + 1, OTHER + 1), -np.inf)
        behind[n] = 0
        by_end: dict[int, list] = {}
        by_start: dict[int, list] = {}
        for s, v in scored:
            by_end.setdefault(s[1], []).append((s, v))
            by_start.setdefault(s[0], []).append((s, v))
        for e in range(1, n + 1):
            ahead[e, OTHER] = np.logaddexp.reduce(ahead[e - 1] + self.next[:, OTHER])
            for s, v in by_end.get(e, ()):
                step = np.logaddexp.reduce(ahead[s[0]][:, None] + self.next[:, :OTHER], axis=0) + v
                ahead[e, :OTHER] = np.logaddexp(ahead[e, :OTHER], step)
        for b in range(n - 1, -1, -1):
            behind[b] = self.next[:, OTHER] + behind[b + 1, OTHER]
            for s, v in by_start.get(b, ()):
                step = np.logaddexp.reduce(self.next[:, :OTHER] + v + behind[s[1], :OTHER], axis=1)
                behind[b] = np.logaddexp(behind[b], step)
        total = np.logaddexp.reduce(ahead[n])
        wanted = {(a, b): KINDS.index(kind) for kind, a, b in gold}
        change = np.zeros_like(self.next)
        starts = {}
        for s, v in scored:
            pairs = np.exp(ahead[s[0]][:, None] + self.next[:, :OTHER] + v + behind[s[1], :OTHER] - total)
            change[:, :OTHER] -= pairs
            step = -pairs.sum(axis=0)
            if (kind := wanted.get((s[2], s[3]))) is not None:
                step[kind] += 1
                starts[s[0]] = (s[1], kind)
            for f in s[4]:
                self.weights[f] = self.weights.get(f, np.zeros(OTHER)) * (1 - 1e-4) + rate * step
        for b in range(n):
            change[:, OTHER] -= np.exp(ahead[b] + self.next[:, OTHER] + behind[b + 1, OTHER] - total)
        at, label = 0, OTHER
        while at < n:
            to, kind = starts.get(at, (at + 1, OTHER))
            change[label, kind] += 1
            at, label = to, kind
        self.next += rate * change


def _example(rng: random.Random) -> tuple[str, list[Span]]:
    """A made-up sentence for training, with at most two labelled spans. None of its data is real."""
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9)))
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    host = lambda dot: dot.join([word() + rng.choice(["", number(1)]), "example", rng.choice(["com", "org", "net"])])

    def card() -> str:
        body = number(15)
        digits = next(body + str(d) for d in range(10) if luhn(body + str(d)))
        return rng.choice([digits, " ".join(digits[k : k + 4] for k in range(0, 16, 4))])

    secret = lambda: rng.choice([
        "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([32, 40, 64]))),
        "".join(rng.choice("abcDEFghJK0123456789") for _ in range(rng.randint(20, 40))),
    ])
    makers = {
        "email": lambda: rng.choice([f"{word()}.{number(2)}@{host('.')}", f"{word()} at {host(' dot ')}"]),
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: rng.choice(["+1 ", "", ""]) + rng.choice([f"({number(3)}) 555-{number(4)}", f"{number(3)}-555-{number(4)}"]),
        "secret": secret,
        "": lambda: rng.choice([
            number(rng.randint(1, 7)), f"20{number(2)}-0{rng.randint(1, 9)}-1{number(1)}", f"{number(1)}.{number(2)}.{number(1)}",
            f"{word()}{number(2)}", f"{number(2)}:{number(2)}", next(x for x in iter(lambda: number(16), "") if not luhn(x)),
            f"@{word()}", f"{number(3)},{number(2)}", f"{word()}-{word()}", f"{rng.randint(256, 999)}.{number(3)}.{number(2)}.{number(1)}",
        ]),
    }
    text, spans = " ".join(word() for _ in range(rng.randint(1, 4))), []
    for _ in range(rng.randint(1, 2)):
        kind = rng.choice([*KINDS, "", "", ""])
        if kind and (kind == "secret" or rng.random() < 0.3):
            text += " " + rng.choice(sorted(CUES[kind]))
        text += rng.choice([' = "', ": "]) if kind == "secret" else " "
        made = makers[kind]()
        if kind:
            spans.append((kind, len(text), len(text) + len(made)))
        text += made + rng.choice(["", "", ",", "."]) + " " + " ".join(word() for _ in range(rng.randint(1, 4)))
    return text, spans


@lru_cache(maxsize=2)
def trained_field(examples: int = 1200, seed: int = 7) -> SpanField:
    """A field fitted to ``examples`` made-up sentences; the same arguments give the same weights."""
    rng, field = random.Random(seed), SpanField()
    for k in range(examples):
        text, spans = _example(rng)
        field.learn(text, [m.span() for m in PIECE.finditer(text)], spans, rate=0.3 / (1 + 3 * k / examples))
    return field


def _after_blank(text: str, start: int, at: int) -> int:
    """The place after the last blank between ``start`` and ``at``; without one it is ``start``."""
    return max(start, *(text.rfind(blank, start, max(start, at)) + 1 for blank in " \n\t"))


def _stretches(text: str, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """The parts between two places that the field reads: all anchors with a margin on both sides.

    Margins that touch make one stretch, however long, and stretches begin and
    end at blanks, so that no personal data lies in two of them.
    """
    begin = end = start
    last = None  # end of the anchor before
    for m in _ANCHOR.finditer(text, start, stop):
        if last is None or m.start() > max(end, last + MARGIN):
            if last is not None:
                blank = _BLANK.search(text, last + MARGIN, stop)
                end = blank.start() if blank else stop
            near = _after_blank(text, end, _after_blank(text, end, m.start()) - MARGIN)
            if last is None:
                begin = near
            elif near > end:
                yield begin, end
                begin = near
        last = m.end()
    if last is not None:
        blank = _BLANK.search(text, last + MARGIN, stop)
        yield begin, blank.start() if blank else stop


def personal_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The exact spans of a text, and those that the field adds where no exact span lies."""
    base = base_spans(text)
    added: list[Span] = []
    free = 0  # end of the exact spans so far
    for a, b in [*sorted((a, b) for _, a, b in base), (len(text), len(text))]:
        for start, stop in _stretches(text, free, a) if free < a else ():
            added += field.decode(text, [m.span() for m in PIECE.finditer(text, start, stop)])
        free = max(free, b)
    return base, added


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id, its exact spans and the added ones, each an array of (kind, start, stop)."""
    field = trained_field()
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [dict(zip(("kind", "start", "stop"), s)) for s in spans]
        for part in parts:
            found = [personal_spans(t.as_py() or "", field) for t in part.column(1)]
            yield pa.record_batch(
                [part.column(0), *(pa.array([named(f[k]) for f in found], span_type) for k in (0, 1))],
                names=["id", "base", "added"],
            )

    spans = "array<struct<kind:string,start:long,stop:long>>"
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string")).mapInArrow(
        batches, f"id long, base {spans}, added {spans}"
    )


def mask(text: str, spans: list[Span]) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data masked in its text; a null text stays null."""
    field, at = trained_field(), docs.columns.index(text)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [t.as_py() for t in part.column(at)]
            masked = [None if t is None else mask(t, sum(personal_spans(t, field), [])) for t in texts]
            yield part.set_column(at, part.schema.field(at), pa.array(masked, part.schema.field(at).type))

    return docs.mapInArrow(batches, docs.schema)
