"""Token ids of whole texts, with the ids of recurring words remembered."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces of text whose ids a worker remembers; twice as many for a time.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 60
# New pieces that the tokenizer gets at a time.
TOGETHER = 1000
SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")
STRAY_BLANK = re.compile(r" (?:(?<!\S )|(?!\S))").search
# A word of Latin letters, and signs that may follow it; an apostrophe could belong to a contraction.
LETTERS = "".join(c for c in map(chr, range(ord("A"), ord("ÿ") + 1)) if c.isalpha() and c not in "ªµº")
PLAIN_WORD = re.compile(rf"([{LETTERS}]+)([!-&(-/:-@\[-`{{-~][!-/:-@\[-`{{-~]*)?").fullmatch


class Encoder:
    """Encodes as the tokenizer in `path` does without added special tokens.

    Texts in which a special token is spelled out are encoded whole, as the tokenizer looks for it first.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        self.mark = next(((i, t.content) for i, t in added.items() if t.special and not (t.lstrip or t.rstrip or t.normalized)), None)
        self.blank, self.spelled = self.spelling()
        self.signs = lru_cache(10_000)(lambda x: self.encode_whole([x])[0])
        self.pieces: dict[str, bytes] = {}  # by what follows the blank
        self.older: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words that the tokenizer hands to its model, in the model's spelling."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def spelling(self) -> tuple[str, dict[int, str] | None]:
        """How the model spells the blank before a word and each of LETTERS.

        None for the letters if the tokenizer doesn't part words from signs, or looks at more than single letters.
        """
        if self.tokenizer.pre_tokenizer is None:
            return "", None
        spelled = {ord(x): "".join(self.split(x)) for x in LETTERS}
        blank = self.split(" a")[0].removesuffix(spelled[ord("a")])
        as_expected = self.split(f" {LETTERS}.-a") == [blank + LETTERS.translate(spelled), *self.split(".-"), *self.split("a")]
        return blank, spelled if as_expected else None

    def encode_new(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that follow a blank.

        Most new pieces are plain words. The model gets these directly, as splitting text takes most of a tokenizer's
        time.
        """
        found = [PLAIN_WORD(x) if self.spelled else None for x in pieces]
        others = iter(self.encode_pieces([" " + x for x, word in zip(pieces, found, strict=True) if word is None]))
        tokenize, blank, spelled = self.tokenizer.model.tokenize, self.blank, self.spelled
        ids = []
        for word in found:
            if word is None:
                ids.append(next(others))
            else:
                letters, signs = word.groups()
                own = array("I", [t.id for t in tokenize(blank + letters.translate(spelled))]).tobytes()
                ids.append(own + self.signs(signs) if signs else own)
        return ids

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces without special tokens.

        Many are joined by a special token, as tokenizers encode what stands on either side of it by itself; that is
        cheaper than one call for each.
        """
        if self.mark is None:
            return self.encode_whole(pieces)
        found = []
        for start in range(0, len(pieces), TOGETHER):
            (data,) = self.encode_whole([self.mark[1].join(pieces[start : start + TOGETHER])])
            ends = (np.flatnonzero(np.frombuffer(data, "<u4") == self.mark[0]) * 4).tolist()
            found += [data[a:b] for a, b in zip([0, *[x + 4 for x in ends]], [*ends, len(data)], strict=True)]
        return found

    def encode_following(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces that follow a blank, as far as possible from memory."""
        if len(self.pieces) > REMEMBERED:
            self.older, self.pieces = self.pieces, {}
        known, older = self.pieces, self.older
        for piece in older.keys() & set(pieces).difference(known):
            known[piece] = older[piece]
        new = [x for x in pieces if x not in known]
        known.update(zip(new, self.encode_new(new), strict=True))
        found = [known[x] for x in pieces]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        Texts are cut at every single blank between two other characters; the blank belongs to what follows. Byte-pair
        tokenizers that split at white space never join ids across such a cut. Every distinct piece is looked up once.
        """
        found: list[bytes] = [b""] * len(texts)
        plain, stray = [], []
        for at, text in enumerate(texts):
            if any(x in text for x in self.special):
                found[at] = self.encode_whole([text])[0]
            else:
                (stray if STRAY_BLANK(text) else plain).append(at)
        if not plain and not stray:
            return found
        by_blank = pc.split_pattern(pa.array([texts[x] for x in plain], pa.string()), " ")
        cut = pa.concat_arrays([by_blank, pa.array([SINGLE_BLANK.split(texts[x]) for x in stray], pa.list_(pa.string()))])
        pieces, ends = cut.flatten(), cut.offsets.to_numpy()
        follows = np.ones(len(pieces), bool)
        follows[ends[:-1]] = False
        following = pieces.filter(pa.array(follows)).dictionary_encode()
        data = self.encode_following(following.dictionary.to_pylist())
        place = np.empty(len(pieces), np.int64)
        place[follows] = following.indices.to_numpy()
        place[~follows] = len(data) + np.arange(len(cut))
        data += self.encode_pieces(pieces.filter(pa.array(~follows)).to_pylist())

        sizes = np.array([len(x) // 4 for x in data])
        n = sizes[place]
        until = np.cumsum(n)
        shift = (np.cumsum(sizes) - sizes)[place] - (until - n)
        ids = np.frombuffer(b"".join(data), "<u4")[np.arange(until[-1]) + np.repeat(shift, n)]
        start = 0
        for at, end in zip(plain + stray, until[ends[1:] - 1].tolist(), strict=True):
            found[at] = ids[start:end].tobytes()
            start = end
        return found


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return Encoder(path)
