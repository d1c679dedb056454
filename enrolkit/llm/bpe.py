"""Byte-pair encoding with forced boundaries.

Merging two symbols gives a token of the vocabulary, so two neighbouring bytes that stand together in no token are never
merged into one. Words are cut at all such places, and the fragments are encoded on their own. Fragments recur far more
often than words, so most of them are encoded once and remembered.

Reads tokenizer files of the kind that lower-cases text, drops white space and marks the ends of words.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import cache

import regex

REMEMBERED = 300_000
LONGEST_REMEMBERED = 60


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Remembered(dict):
    """A mapping that computes what it lacks, and starts afresh when it has grown too large."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class Bpe:
    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        pattern = next(x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.words_in = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_in = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = self.vocabulary | self.special
        self.tokens = [""] * (max(names.values()) + 1)
        for token, number in names.items():
            self.tokens[number] = token
        self.letters = byte_letters()
        bare = [t.removesuffix(self.end) for t in self.vocabulary if t not in self.special]
        self.joined = {t[i : i + 2] for t in bare for i in range(len(t) - 1)}
        self.fragments = Remembered(self.encode_fragment)
        self.words = Remembered(self.encode_word)
        self.pieces = Remembered(self.encode_piece)

    def encode_fragment(self, fragment: str) -> list[int]:
        """Merge the pair of the lowest rank, the leftmost first, until none is left; U+0000 marks the end of a word."""
        symbols: list[str | None] = list(fragment.removesuffix("\0"))
        if fragment[-1] == "\0":
            symbols[-1] += self.end
        n, ranks = len(symbols), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if (rank := ranks.get(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, pair = heapq.heappop(waiting)
            j = after[i] if symbols[i] is not None else n
            if j >= n or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j] = symbols[i] + symbols[j], None
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                if (rank := ranks.get(new := (symbols[i], symbols[after[i]]))) is not None:
                    heapq.heappush(waiting, (rank, i, new))
            if before[i] >= 0 and (rank := ranks.get(new := (symbols[before[i]], symbols[i]))) is not None:
                heapq.heappush(waiting, (rank, before[i], new))
        return [self.vocabulary[s] for s in symbols if s is not None]

    def encode_word(self, word: str) -> list[int]:
        """Cut a word where two bytes are never joined, and encode the fragments."""
        letters = "".join(map(self.letters.__getitem__, word.encode()))
        start, ids = 0, []
        for i in range(1, len(letters)):
            if letters[i - 1 : i + 1] not in self.joined:
                ids += self.fragments[letters[start:i]]
                start = i
        return ids + self.fragments[letters[start:] + "\0"]

    def encode_piece(self, piece: str) -> list[int]:
        text = unicodedata.normalize("NFC", piece)
        # Letter by letter, as the sigma at the end of a word has no form of its own here.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return [i for word in self.words_in(text) for i in self.words[word]]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; special tokens spelled out in it get their own ids."""
        ids: list[int] = []
        for part in self.special_in.split(text) if any(x in text for x in self.special) else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for found in map(self.pieces.__getitem__, part.split(" ")):
                    ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens with blanks between them, end marks included, as files without a decoder ask for."""
        return " ".join(map(self.tokens.__getitem__, ids))


@cache
def bpe(path: str) -> Bpe:
    """The worker's encoder for a tokenizer file, loaded once."""
    return Bpe(path)
