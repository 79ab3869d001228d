"""Token ids of many texts by a public word-level BPE vocabulary.

The vocabulary drops white space, so a text's ids are the ids of its words
one after another. Words repeat: each is encoded once and then looked up,
several times faster than encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from itertools import filterfalse

import numpy as np
import regex
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
# Printable characters of ASCII, Latin-1 and Latin Extended-A/B without the
# soft hyphen; composed forms that lower-case one to one.
_PLAIN = re.compile("[\x21-\x7e\xa1-\xac\xae-įı-ǃǍ-ǰ]+")
_PLAIN_LINES = re.compile(f"[\n{_PLAIN.pattern[1:]}")
# str.split() takes these as white space, the vocabulary does not.
_SEPARATORS = "[\x1c-\x1f]"
_SLICE = 1 << 20


def _byte_letters() -> dict[int, str]:
    """The printable stand-ins of byte-level BPE for the 256 byte values."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


class WordTokenizer:
    """Encodes texts as ``tokenizers`` does without adding special tokens.

    The name of a special token inside a text is ordinary text, so that no
    document can pass for a control token. With ``special_tokens`` it becomes
    the token. ``max_words`` bounds the table of words kept; it restarts when
    full.
    """

    def __init__(self, path: str, max_words: int = 1_000_000, special_tokens: bool = False):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = not special_tokens
        names = [t["content"] for t in spec.get("added_tokens", []) if special_tokens]
        # Texts that hold one are encoded whole.
        self._whole = re.compile("|".join([_SEPARATORS, *map(re.escape, names)]), re.IGNORECASE)
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._letters = _byte_letters()
        self._max_words = max_words
        self._restart()

    def _restart(self) -> None:
        self._index: dict[str, int] = {}
        self._parts: dict[str, tuple[int, ...]] = {}
        self._ids = np.empty(1 << 20, np.uint32)
        self._ends = np.zeros(self._max_words + 1, np.int64)

    def _part(self, part: str) -> tuple[int, ...]:
        known = self._parts.get(part)
        if known is None:
            letters = part.encode().decode("latin-1").translate(self._letters)
            known = self._parts[part] = tuple(t.id for t in self._tokenizer.model.tokenize(letters))
        return known

    def _encode_word(self, word: str) -> Sequence[int]:
        if not _PLAIN.fullmatch(word):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        return self._encode_plain(word.lower())

    def _encode_plain(self, word: str) -> Sequence[int]:
        if word.isalpha():
            return self._part(word)
        if word[:-1].isalpha() and word[-1] in ".,":
            return self._part(word[:-1]) + self._part(word[-1])
        return [i for part in self._pattern.findall(word) for i in self._part(part)]

    def _add(self, words: list[str]) -> None:
        ids: list[int] = []
        n, ends = len(self._index), []
        start = int(self._ends[n])
        lines, known = "\n".join(words), self._parts.get
        if _PLAIN_LINES.fullmatch(lines):
            for word in lines.lower().split("\n"):
                part = known(word)
                if part is None:
                    last = word[-1]
                    if last in ".,":
                        part = known(word[:-1])
                        if part is not None:
                            part += known(last) or self._part(last)
                ids += self._encode_plain(word) if part is None else part
                ends.append(len(ids))
        else:
            for word in words:
                ids += self._encode_word(word)
                ends.append(len(ids))
        while start + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty_like(self._ids)])
        self._ids[start : start + len(ids)] = ids
        self._ends[n + 1 : n + 1 + len(words)] = np.array(ends, np.int64) + start
        self._index.update(zip(words, range(n, n + len(words))))

    def _encode_slice(self, text: str) -> np.ndarray:
        words = text.split()
        new = list(dict.fromkeys(filterfalse(self._index.__contains__, words)))
        if len(self._index) + len(new) > self._max_words:
            self._restart()
            new = list(dict.fromkeys(words))
        if len(new) > self._max_words:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if new:
            self._add(new)
        at = np.array(list(map(self._index.__getitem__, words)), np.int64)
        starts = self._ends[at]
        lengths = self._ends[at + 1] - starts
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self._ids[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of ``text`` as unsigned 32-bit integers; none for null."""
        if not text:
            return np.empty(0, np.uint32)
        if self._whole.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if len(text) <= _SLICE:
            return self._encode_slice(text)
        parts, start = [], 0
        while start < len(text):
            end = start + _SLICE
            while end < len(text) and not text[end].isspace():
                end += 1
            parts.append(self._encode_slice(text[start:end]))
            start = end
        return np.concatenate(parts)


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
