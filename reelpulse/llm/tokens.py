"""Token ids of many texts at once, as a tokenizer file defines them."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A word that both libraries split alike, whatever their Unicode version, and
# that starts a new token after a space.
_PLAIN_WORD = re.compile(r"[!-~À-ɏ][\t\n\r!-~À-ɏ]*")
WORDS_AT_ONCE = 100_000


class TextEncoder:
    """Encodes texts with the tokenizer of a JSON file; no special tokens are added, those written in a text count.

    Texts repeat their words a lot. With a byte-level tokenizer a word after a
    single space has the same ids everywhere, so each distinct word of a batch
    is encoded once. Texts in other scripts, or with other white space, go
    through the tokenizer as they are.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = None
        split = spec.get("pre_tokenizer") or {}
        plain = not spec.get("normalizer") and spec["model"].get("type") == "BPE"
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        # A special token with a space in it would be torn apart.
        plain = plain and not any(" " in s for s in self.special)
        if plain and split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space"):
            byte_of = self._byte_letters()
            ranks = {
                bytes(byte_of[c] for c in token): rank
                for token, rank in spec["model"]["vocab"].items()
                if token not in self.special
            }
            self.words = tiktoken.Encoding(
                "words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self.opens = np.zeros(max(ranks.values()) + 1, dtype=bool)
            self.opens[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    @staticmethod
    def _byte_letters() -> dict[str, int]:
        """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
        shown = {b for r in ((33, 126), (161, 172), (174, 255)) for b in range(r[0], r[1] + 1)}
        hidden = [b for b in range(256) if b not in shown]
        return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encoded_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as it stands after a space."""
        out: list[bytes] = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at : at + WORDS_AT_ONCE]
            ids = np.array(self.words.encode_ordinary(" " + " ".join(some)), dtype="<u4")
            bounds = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            out += [data[a:b] for a, b in zip(bounds, bounds[1:])]
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit numbers; a null text is empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if self.words is None:
            return [self._whole(t) for t in texts.to_pylist()]
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        plain = np.array([_PLAIN_WORD.fullmatch(w) is not None for w in words], dtype=bool)
        for special in self.special:
            plain &= ~pc.match_substring(coded.dictionary, special).to_numpy(zero_copy_only=False)
        ids: list[bytes | None] = [None] * len(words)
        known = np.flatnonzero(plain).tolist()
        for k, data in zip(known, self._encoded_words([words[k] for k in known])):
            ids[k] = data
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        other = np.concatenate([[0], np.cumsum(~plain[codes])])
        out = []
        for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if other[b] != other[a]:
                out.append(self._whole(texts[k].as_py()) if len(texts[k].as_py()) else b"")
                continue
            first = np.array(self.words.encode_ordinary(words[codes[a]]), dtype="<u4").tobytes()
            out.append(first + b"".join([ids[c] for c in codes[a + 1 : b].tolist()]))
        return out


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer."""
    return TextEncoder(definition)
