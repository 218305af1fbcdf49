"""Exact token counts of texts and of all their beginnings.

Byte-pair encoding has a last token for every beginning of a word, and what
stands before that token is encoded as if it stood alone. So the count at each
position follows from one earlier position: the one where the only fitting last
token starts. Counts of longer texts add up word by word. Questions such as
"how much of this text fits into 2,048 tokens" are then look-ups, without
encoding any part again.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from keyfold.session import ship_package

LIMIT = 2048
# Strings whose counts a task remembers, of each kind: between spaces, words, beginnings of words.
_REMEMBERED = 400_000
# Beginnings of words of more characters are not remembered.
_LONG = 48
# Characters that no normalisation changes but for their case, one by one.
_PLAIN = re.compile("[!-~¡-¬®-įı-ňŊ-ž]+")
# A character with all that may join it: marks, and vowels and final consonants of Korean syllables.
_JOINED = regex.compile("(?s).[\\p{M}\u1160-\u11ff]*")


class PrefixCounts:
    """Token counts by a byte-pair vocabulary whose tokens mark the ends of words.

    ``definition`` is the text of the tokenizer's JSON file. Counts are those of
    the ``tokenizers`` library with default handling of special tokens, none added.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.end or model.get("ignore_merges"):
            raise ValueError("a BPE tokenizer with an end-of-word suffix is needed")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {tuple(p): i for i, p in enumerate(pairs)}
        self.vocab = model["vocab"]
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocab)
        self.library = Tokenizer.from_str(definition)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        encode = self.library.pre_tokenizer.pre_tokenize_str
        self.symbols = {c: "".join(s for s, _ in encode(c)) for c in map(chr, range(33, 0x17F)) if _PLAIN.fullmatch(c)}
        self.chunks: dict[str, int] = {}
        self.pieces: dict[str, int] = {}
        self.begins: dict[str, tuple[str, int]] = {}
        self.fits = lru_cache(maxsize=500_000)(self._fits)
        self.normal_length = lru_cache(maxsize=100_000)(lambda c: len(self.library.normalizer.normalize_str(c)))

    def _fits(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart when their text is encoded together."""
        ends = right.endswith(self.end)
        parts = [*left, *right.removesuffix(self.end)]
        if ends:
            parts[-1] += self.end
        while len(parts) > 1:
            rank, i = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts == [left, right]

    def _last(self, word: str, upto: int, end: str, last: list[str]) -> str:
        """The last token of ``word[:upto]``."""
        for start in range(max(0, upto - self.longest), upto):
            token = word[start:upto] + end
            if token in self.vocab and (not start or self.fits(last[start], token)):
                return token
        raise ValueError(f"no token of the vocabulary ends {word[:upto]!r}")

    def word(self, word: str, ends: Iterable[int] = ()) -> list[int]:
        """Counts of the beginnings of a word, given in the vocabulary's symbols, that end at ``ends``; else of the whole."""
        last, counts, closed, ends = [""], [0], [], set(ends) or {len(word)}
        for upto in range(1, len(word) + 1):
            if upto in ends:
                token = self._last(word, upto, self.end, last)
                closed.append(counts[upto + len(self.end) - len(token)] + 1)
            if upto < len(word):
                token = self._last(word, upto, "", last)
                last.append(token)
                counts.append(counts[upto - len(token)] + 1)
        return closed

    def _beginning(self, begin: str) -> tuple[str, int]:
        """Last token and token count of a word's beginning, remembered for all words that share it."""
        found = self.begins.get(begin)
        if found is None:
            for start in range(max(0, len(begin) - self.longest), len(begin)):
                token = begin[start:]
                if token in self.vocab:
                    left, n = self._beginning(begin[:start]) if start else ("", 0)
                    if not start or self.fits(left, token):
                        found = self.begins[begin] = token, n + 1
                        break
        return found

    def whole(self, word: str) -> int:
        """Tokens of a word given in the vocabulary's symbols."""
        if len(word) > _LONG:
            return self.word(word)[-1]
        for start in range(max(0, len(word) - self.longest), len(word)):
            token = word[start:] + self.end
            if token in self.vocab:
                if not start:
                    return 1
                left, n = self._beginning(word[:start])
                if self.fits(left, token):
                    return n + 1
        raise ValueError(f"no token of the vocabulary ends {word!r}")

    def _pieces(self, chunk: str) -> list[str]:
        if _PLAIN.fullmatch(chunk):
            return ["".join(map(self.symbols.__getitem__, w)) for w in self.words.findall(chunk.lower())]
        normal = self.library.normalizer.normalize_str(chunk)
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def chunk(self, chunk: str) -> int:
        """Tokens of a string without spaces."""
        n = len(self.special.findall(chunk)) if "<|" in chunk else 0
        for part in self.special.split(chunk) if n else [chunk]:
            for piece in self._pieces(part):
                known = self.pieces.get(piece)
                if known is None:
                    known = self.pieces[piece] = self.whole(piece)
                n += known
        return n

    def at_spaces(self, text: str) -> tuple[list[str], list[int]]:
        """Strings between the text's spaces and line breaks, and the tokens of each."""
        chunks = text.replace("\n", " ").split(" ")
        known = self.chunks
        try:
            return chunks, [known[c] for c in chunks]
        except KeyError:
            for store in (known, self.pieces, self.begins):
                if len(store) > _REMEMBERED:
                    store.clear()
            for c in set(chunks).difference(known):
                known[c] = self.chunk(c) if c else 0
            return chunks, [known[c] for c in chunks]

    def prefixes(self, text: str) -> list[int]:
        """Tokens of ``text[:i]`` for every i from 0 to the text's length."""
        out = [0]
        for chunk, n in zip(*self.at_spaces(text)):
            out += [out[-1] + k for k in self._within(chunk)]
            out.append(out[-1])
        return out[:-1]

    def _within(self, chunk: str) -> list[int]:
        """Tokens of each beginning of a string without spaces, from one character on."""
        out: list[int] = []
        done = at = 0
        for special in self.special.finditer(chunk):
            # Until its last character is there, a special token is ordinary text.
            counts = self._ordinary(chunk[at:special.end() - 1])
            out += [done + n for n in counts]
            done += 1 + (counts[special.start() - at - 1] if special.start() > at else 0)
            out.append(done)
            at = special.end()
        return out + [done + n for n in self._ordinary(chunk[at:])]

    def _ordinary(self, text: str) -> list[int]:
        """Tokens of each beginning of a text without special tokens.

        Beginnings of a normalised text are normalised, so one pass over its words
        counts them all. Only those that end inside characters that normalisation
        joins are encoded on their own, from the start of their word.
        """
        normalize = self.library.normalizer.normalize_str
        units = [text] if unicodedata.is_normalized("NFC", text) else _JOINED.findall(text)
        # Where each beginning ends in the normal text; None inside joined characters.
        ends: list[int | None] = []
        size = 0
        for unit in units:
            if unicodedata.is_normalized("NFC", unit):
                for char in unit:
                    size += self.normal_length(char)
                    ends.append(size)
            else:
                ends += [None] * (len(unit) - 1)
                size += len(normalize(unit))
                ends.append(size)
        normal = normalize(text)
        if size != len(normal):
            return [self.chunk(text[:i]) for i in range(1, len(text) + 1)]
        counts, starts = self._normal_counts(normal)
        out = []
        for i, end in enumerate(ends, 1):
            if end is None:
                whole = i - 1
                while whole and ends[whole - 1] is None:
                    whole -= 1
                # The word may go on from before the joined characters.
                known = ends[whole - 1] if whole else 0
                start = starts[known]
                if start and normal[start - 1] == "'":
                    start = starts[start]  # both may be one contraction
                out.append(counts[start] + self.chunk(normal[start:known] + text[whole:i]))
            else:
                out.append(counts[end])
        return out

    def _normal_counts(self, normal: str) -> tuple[list[int], list[int]]:
        """Tokens of each beginning of a normalised text, from none on, and where the last word of each starts."""
        counts, starts = [0], [0]
        for symbols, (begin, end) in self.library.pre_tokenizer.pre_tokenize_str(normal):
            counts += [counts[-1]] * (begin + 1 - len(counts))
            starts += range(len(starts), begin + 1)
            word, before = normal[begin:end], counts[-1]
            if len(word) > 1 and word[0] == "'" and word[1:].isalpha():
                # A contraction is one word only when it is complete.
                inside = [self.chunk(word[:i]) for i in range(1, len(word) + 1)]
            else:
                inside = self.word(symbols, accumulate(len(c.encode()) for c in word))
            counts += [before + n for n in inside]
            starts += [begin] * len(word)
        counts += [counts[-1]] * (len(normal) + 1 - len(counts))
        starts += range(len(starts), len(normal) + 1)
        return counts, starts

    def fitting(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of the text, and the length of its longest beginning of at most ``limit`` tokens."""
        chunks, counts = self.at_spaces(text)
        total = sum(counts)
        if total <= limit:
            return total, len(text)
        used = at = 0
        for chunk, n in zip(chunks, counts):
            if used + n > limit:
                inside = [i for i, k in enumerate(self._within(chunk), 1) if used + k <= limit]
                return total, at + max(inside, default=0)
            used += n
            at += len(chunk) + 1
        return total, len(text)


def _definition(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_counts(spark: SparkSession, text: Column, tokenizer: str | None = None, limit: int = LIMIT) -> Column:
    """Per text: ``n_tokens``, and ``fitting``, the characters of its longest beginning within ``limit`` tokens.

    A null text counts as empty: no tokens. ``tokenizer`` is a file of the
    ``tokenizers`` library, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    ship_package(spark)
    definition = spark.sparkContext.broadcast(_definition(tokenizer))

    @F.arrow_udf("n_tokens bigint, fitting bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = PrefixCounts(definition.value)
        for batch in batches:
            found = [counts.fitting(t.as_py() or "", limit) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([f[i] for f in found], pa.int64()) for i in range(2)], ["n_tokens", "fitting"])

    return count(text)


def prefix_token_counts(spark: SparkSession, text: Column, tokenizer: str | None = None) -> Column:
    """For each text the tokens of every beginning, as an array: element i + 1 for the first i characters.

    With it, ``element_at`` answers how many tokens any beginning has.
    """
    ship_package(spark)
    definition = spark.sparkContext.broadcast(_definition(tokenizer))

    @F.arrow_udf("array<int>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = PrefixCounts(definition.value)
        for batch in batches:
            yield pa.array([counts.prefixes(t.as_py() or "") for t in batch], pa.list_(pa.int32()))

    return count(text)
