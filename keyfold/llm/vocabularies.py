"""Vocabularies of the ``tokenizers`` library, read for ``tiktoken``, which encodes several times faster."""

from __future__ import annotations

import json
import re
from itertools import groupby

import numpy as np
import regex

# Characters that no normalisation changes but for their case, one by one.
_PLAIN_CHARS = "!-~¡-¬®-įı-ňŊ-ž"
_PLAIN_TEXT = re.compile(f"[ \n{_PLAIN_CHARS}]*")


def byte_ranks(spec: dict, word_end: str = "") -> dict[bytes, int]:
    """Ids of a byte-level vocabulary by the bytes that each token stands for.

    Special tokens are left out. Where tokens mark the ends of words, ``word_end``
    is put in place of the mark.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    # The library writes bytes as printable characters: those that are printable
    # as they are, then the others from U+0100 on.
    printable = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    mark = spec["model"].get("end_of_word_suffix") or "\0"
    return {
        bytes(map(byte_of.__getitem__, token.removesuffix(mark))) + (word_end.encode() if token.endswith(mark) else b""): i
        for token, i in spec["model"]["vocab"].items() if token not in special
    }


class WordEndIds:
    """Ids of texts by a vocabulary whose tokens mark the ends of words, as the library gives them.

    ``definition`` is the tokenizer's JSON file. Its tokens never hold white space,
    so a space can stand for the end mark: each word is encoded with a space
    behind it. Strings with characters that normalisation may change, or with
    special tokens written out, are left to the library.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or not spec["model"].get("end_of_word_suffix"):
            raise ValueError("a BPE tokenizer with an end-of-word suffix is needed")
        self.library = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.fast = Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=byte_ranks(spec, " "), special_tokens={})

    def _plain(self, text: str) -> bool:
        return bool(_PLAIN_TEXT.fullmatch(text)) and not any(s in text for s in self.special)

    def _encode(self, text: str, plain: bool) -> np.ndarray:
        if not plain:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        words = self.words.findall(text.lower())
        return self.fast.encode_to_numpy(" ".join(words) + " ") if words else np.zeros(0, np.uint32)

    def __call__(self, text: str) -> np.ndarray:
        if self._plain(text):
            return self._encode(text, True)
        # No token reaches over a space, so only the strings that need the library go there.
        return np.concatenate([
            self._encode(" ".join(strings), plain) for plain, strings in groupby(text.split(" "), self._plain)])
