"""The language of a text, by how few phrases it takes to write it from known texts.

For each language a suffix automaton holds all substrings of some labelled text.
A new text is parsed against it: each phrase is the longest run that occurs in
the known text, the next one starts where it ends. The language that needs the
fewest phrases per character wins.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import ship_package

UNKNOWN = "und"
# Known text per language: at most this many excerpts of this many characters.
EXCERPTS = 80
EXCERPT_CHARS = 400
# Letters with a symbol of their own; rarer ones share one.
_LETTERS = 120
_SPACE = 1
_LETTER = regex.compile(r"\p{L}")
# Long texts are parsed in parts of this many characters, side by side.
_PART = 256
_CHUNK = 1 << 19


@dataclass
class LanguageModel:
    """Automata of all languages in one table; a language's first row is its start."""

    languages: list[str]
    symbols: np.ndarray
    table: np.ndarray
    starts: np.ndarray


def _suffix_automaton(text: np.ndarray, size: int) -> np.ndarray:
    """Transitions of the automaton of all substrings: next state by state and symbol, 0 for none."""
    steps = np.zeros((2 * len(text) + 2, size), np.int32)
    link, length, last, n = [-1] * len(steps), [0] * len(steps), 0, 1
    for c in text.tolist():
        new, n = n, n + 1
        length[new] = length[last] + 1
        at = last
        while at >= 0 and not steps[at, c]:
            steps[at, c] = new
            at = link[at]
        if at < 0:
            link[new] = 0
        else:
            to = int(steps[at, c])
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy, n = n, n + 1
                length[copy], link[copy] = length[at] + 1, link[to]
                steps[copy] = steps[to]
                while at >= 0 and steps[at, c] == to:
                    steps[at, c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return steps[:n]


def _is_letter(char: str) -> bool:
    return char.isalpha() or unicodedata.category(char)[0] == "M"


def _as_symbols(text: str, symbols: np.ndarray) -> np.ndarray:
    """Letters as symbols, everything between them as one space."""
    codes = symbols[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]
    return codes[(codes != _SPACE) | (np.append(_SPACE, codes[:-1]) != _SPACE)]


def build_model(known: dict[str, list[str]]) -> LanguageModel:
    """A model from some texts of each language; without any, it knows no language."""
    counts = Counter(c for texts in known.values() for t in texts for c in t.lower() if _is_letter(c))
    letters = [c for c, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:_LETTERS]]
    other = len(letters) + 2
    symbols = np.array([other if _is_letter(chr(i)) else _SPACE for i in range(0x110000)], np.uint8)
    for i, c in enumerate(letters):
        symbols[ord(c)] = i + 2
    tables, starts, rows = [], [], 0
    for _, texts in sorted(known.items()):
        steps = _suffix_automaton(np.concatenate([_as_symbols(t + " ", symbols) for t in texts]), other + 1)
        tables.append(np.where(steps > 0, steps + rows, 0))
        starts.append(rows)
        rows += len(steps)
    table = np.concatenate([*tables, np.zeros((1, other + 1))]).astype(np.int32)
    return LanguageModel(sorted(known), symbols, table, np.array(starts, np.int64))


def train(labelled: DataFrame, text_col: str = "text", language_col: str = "lang",
          excerpts: int = EXCERPTS, excerpt_chars: int = EXCERPT_CHARS) -> LanguageModel:
    """Learn every language in ``language_col`` from a bounded sample of its texts.

    At most ``excerpts`` different texts per language are used, chosen by a hash of
    the text, and of each a piece of ``excerpt_chars`` characters. Rows without
    text or language are left out; if none are left, the model knows no language.
    """
    key = F.xxhash64(text_col)
    rows = labelled.where(F.col(language_col).isNotNull() & (F.length(text_col) > 0))
    sizes = {r[0]: r[1] for r in rows.groupBy(language_col).agg(F.approx_count_distinct(key)).collect()}
    if not sizes:
        return build_model({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 4 * excerpts / n))])
    spread = F.pmod(key, F.lit(1_000_000)) / 1_000_000
    at = F.pmod(key, F.greatest(F.length(text_col) - excerpt_chars, F.lit(1))).cast("int") + 1
    sample = (
        rows.where(spread < share[F.col(language_col)])
        .select(F.col(language_col).alias("language"), key.alias("key"),
                F.substring(F.col(text_col), at, F.lit(excerpt_chars)).alias("excerpt"))
        .dropDuplicates(["language", "key"])
    )
    known: dict[str, list[str]] = {}
    for r in sample.orderBy("key").collect():
        texts = known.setdefault(r["language"], [])
        if len(texts) < excerpts:
            texts.append(r["excerpt"])
    return build_model(known)


def phrases(texts: list[np.ndarray], model: LanguageModel) -> np.ndarray:
    """Phrases that each text needs in each language, as an array of texts by languages."""
    data = np.concatenate(texts)
    begins, owners, at = [], [], 0
    for i, text in enumerate(texts):
        part = np.arange(0, len(text), _PART)
        begins.append(part + at)
        owners.append(np.full(len(part), i))
        at += len(text)
    begin, owner = np.concatenate(begins).astype(np.int64), np.concatenate(owners)
    ends = np.cumsum([len(t) for t in texts])
    length = np.minimum(begin + _PART, ends[owner]) - begin
    order = np.argsort(-length, kind="stable")
    begin, length, owner = begin[order], length[order], owner[order]
    live = np.searchsorted(-length, -np.arange(_PART), "left")
    size = model.table.shape[1]
    table, starts = model.table.ravel(), model.starts[:, None] * size
    state = np.repeat(model.starts[:, None], len(begin), 1)
    count = np.ones((len(starts), len(begin)), np.int32)
    for step in range(int(length[0]) if len(length) else 0):
        n = live[step]
        symbol = data[begin[:n] + step]
        after = table[state[:, :n].astype(np.int64) * size + symbol]
        ended = after == 0
        if step:
            count[:, :n] += ended
        again = table[starts + symbol]
        state[:, :n] = np.where(ended, np.where(again == 0, model.starts[:, None], again), after)
    return np.stack([np.bincount(owner, weights=c, minlength=len(texts)) for c in count], 1)


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Per text ``language``, ``score`` and ``phrase_chars``.

    ``score`` is 0 where two languages fit equally well and nears 1 where the
    second best needs many times the phrases. ``phrase_chars`` is the mean length
    of a phrase in the best language; text in none of the languages has short
    ones. A text that is null, empty or without letters is ``und`` with score 0, as
    is every text if the model knows no language.
    Ties go to the first language in alphabetical order.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double, phrase_chars double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value

        def results(texts: list[np.ndarray]) -> Iterator[dict]:
            needed = phrases(texts, model) if model.languages else np.ones((len(texts), 1))
            for text, n in zip(texts, needed):
                if not model.languages or not len(text) or text.max() <= _SPACE:
                    yield {"language": UNKNOWN, "score": 0.0, "phrase_chars": 0.0}
                    continue
                first, second = np.sort(np.append(n, 2 * n.max()))[:2]
                yield {"language": model.languages[int(n.argmin())], "score": float(1 - first / second),
                       "phrase_chars": float(len(text) / first)}

        for batch in batches:
            out: list[dict] = []
            chunk: list[np.ndarray] = []
            size = 0
            for text in batch:
                said = text.as_py() or ""
                # Marks and digits alone are in no language.
                chunk.append(_as_symbols(said if _LETTER.search(said) else "", model.symbols))
                size += len(chunk[-1])
                if size >= _CHUNK:
                    out += results(chunk)
                    chunk, size = [], 0
            if chunk:
                out += results(chunk)
            yield pa.array(out, pa.struct([
                ("language", pa.string()), ("score", pa.float64()), ("phrase_chars", pa.float64())]))

    return classify(text)


def with_known_language(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Drop texts that are in no language: null, empty or without letters.

    Languages are learnt from the labelled rows of ``docs`` themselves. If there
    are none, all texts with letters stay. Columns stay as they are.
    """
    model = train(docs, text_col, language_col)
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    rows = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("row"))
    found = rows.withColumn("found", language_of(docs.sparkSession, F.col("text"), model))
    return found.where(F.col("found")["language"] != UNKNOWN).select("row.*")
