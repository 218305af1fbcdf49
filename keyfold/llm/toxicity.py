"""Toxicity scores from many weak voters.

Voters are short lists of insults, phrases that address someone with one, and
words and beginnings of words that labelled toxic texts have and others lack. One
word with a telling beginning may be chance; several different ones are a sign of
their own, which finds insults that are inflected or compounded. No voter is
reliable alone, and neither are the labels, which vote as well. A generative
model estimates from their agreement how often each is right and which of them
move together, and gives every sampled text a probability. A linear classifier on the voters' findings is trained on those
probabilities and then scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from keyfold.llm.near_duplicates import without_near_duplicates
from keyfold.session import ship_package
from keyfold.sources.paths import ensure_checkpoint_dir

#: Insults by kind; each list is one voter.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb imbecile cretin dimwit halfwit dunce "
                 "idiota imbécil estúpido tonto idiote crétin débile dummkopf trottel schwachkopf",
    "worth": "worthless useless pathetic loser losers failure nobody waste inútil patético minable wertlos versager",
    "disgust": "disgusting scum filth filthy trash garbage vermin vile repulsive asqueroso basura ordure abschaum",
    "ridicule": "clown clowns buffoon joke laughable freak weirdo payaso bouffon witzfigur",
    "abuse": "bastard bitch asshole jerk prick slut whore cunt puta cabrón salope connard arschloch hure",
    "threat": "kill murder rape strangle",
}
#: Phrases that turn a word into an attack.
PHRASES = {
    "addressed": r"\b(?:you|you're|youre|u)\b(?: are| r)?(?: all| such| just| nothing but)?(?: an?| the)? "
                 r"(?:idiots?|morons?|losers?|clowns?|scum|trash|stupid|pathetic|worthless|disgusting)\b",
    "wish": r"\b(?:go|should|hope you) (?:die|hang yourself|kill yourself)\b",
    "silence": r"\bshut (?:the \w+ )?up\b",
}

# Labelled texts that the model is fitted on, about as many as these at most.
TOXIC_TEXTS = 4_000
CLEAN_TEXTS = 8_000
PATTERNS = 400
THRESHOLD = 0.7

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6)
# Likelihood ratio from which a word part counts as a sign of toxic texts, not of chance.
_EVIDENCE = 22.0


def _parts(text: str) -> set[str]:
    """Distinct words and beginnings of words.

    Beginnings end in a hyphen, and in a second one for each that several different words share.
    """
    words = set(_WORD.findall(text.lower()))
    begun = Counter(w[:n] + "-" for w in words for n in _BEGINNINGS if len(w) > n)
    return words.union(begun, (b + "-" for b, n in begun.items() if n > 1))


def _implies(part: str, other: str) -> bool:
    """Whether every text with ``part`` also has the beginning ``other``."""
    stem = other.rstrip("-")
    return part.startswith(stem) and (other == stem + "-" or other == stem + "--" and part.endswith("--"))


@F.arrow_udf(ArrayType(StringType()))
def _word_parts(texts: pa.Array) -> pa.Array:
    return pa.array([list(_parts(t.as_py() or "")) for t in texts], pa.list_(pa.string()))


class Voters:
    """Which voters raise their hand for a text."""

    def __init__(self, patterns: list[str]):
        self.names = [*LEXICONS, *PHRASES, *patterns]
        self.words: dict[str, list[int]] = {}
        for i, name in enumerate(self.names):
            for word in LEXICONS[name].split() if name in LEXICONS else [] if name in PHRASES else [name]:
                self.words.setdefault(word, []).append(i)
        self.stems = {k.rstrip("-") for k in self.words if k.endswith("-")}
        self.phrases = [(self.names.index(n), re.compile(p)) for n, p in PHRASES.items()]

    def __call__(self, text: str) -> set[int]:
        text = text.lower()
        known, stems, words = self.words, self.stems, set(_WORD.findall(text))
        found = {i for w in words.intersection(known) for i in known[w]}
        for n in _BEGINNINGS:
            for stem, times in Counter(w[:n] for w in words if w[:n] in stems and len(w) > n).items():
                found.update(known.get(stem + "-", ()))
                if times > 1:
                    found.update(known.get(stem + "--", ()))
        if "you" in text or "hope" in text or "go" in text or "sh" in text or "u " in text:
            found |= {i for i, p in self.phrases if p.search(text)}
        return found


@dataclass
class ToxicityModel:
    patterns: list[str]
    weights: np.ndarray
    bias: float


def estimate_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from a matrix of texts by voters (true: voted toxic) and labels.

    A voter that says nothing abstains; silence of all is a vote of its own, as
    are a label for and a label against.
    Expectation maximisation alternates between the texts' probabilities and
    the voters' rates among toxic and among clean texts. A voter that moves with
    others among toxic texts shares one say with them.
    """
    votes = np.column_stack([votes, ~votes.any(1), labels, ~labels]).astype(float)
    toxic = np.where(labels, 0.95, 0.05)
    for _ in range(rounds):
        weight, n = toxic.sum(), len(toxic)
        rates = (toxic @ votes + 0.1) / (weight + 0.2)
        false_rates = ((1 - toxic) @ votes + 0.1) / (n - weight + 0.2)
        apart = (votes - rates) * np.sqrt(toxic)[:, None]
        moved = apart.T @ apart
        scale = np.sqrt(np.maximum(moved.diagonal(), 1e-9))
        together = np.maximum(moved / scale[:, None] / scale[None, :], 0) ** 2
        np.fill_diagonal(together, 1)
        say = np.log(rates / false_rates) / together.sum(1)
        logit = np.log((weight + 1) / (n - weight + 1)) + votes @ say
        toxic = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return toxic


def fit_classifier(votes: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by Newton steps."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    penalty = np.full(x.shape[1], 0.05)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (toxic - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def _telling_parts(sample: DataFrame, limit: int) -> list[str]:
    """Word parts that mark toxic texts, the clearest first.

    Near copies would make all their words look telling, so one of each group counts.
    """
    rows = sample.select(F.monotonically_increasing_id().alias("id"), "toxic", "text")
    sample = without_near_duplicates(rows, "id").checkpoint()
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return []
    share = sizes[True] / (sizes[True] + sizes[False])
    counted = (
        sample.select("toxic", F.explode(_word_parts("text")).alias("part")).groupBy("part")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("n"))
    )
    hit = F.col("toxic") * F.log(F.col("toxic") / F.col("n") / share)
    missed = F.when(F.col("n") == F.col("toxic"), 0.0).otherwise(
        (F.col("n") - F.col("toxic")) * F.log((1 - F.col("toxic") / F.col("n")) / (1 - share)))
    telling = counted.where("toxic >= 3 and toxic >= 0.8 * n").withColumn("evidence", 2 * (hit + missed))
    best = telling.where(F.col("evidence") >= _EVIDENCE).orderBy(F.desc("evidence"), "part").limit(limit)
    kept: list[str] = []
    for r in best.collect():
        # A beginning of a word speaks for all longer ones.
        if not any(_implies(r["part"], k) for k in kept):
            kept.append(r["part"])
    return kept


def _shares(rows: DataFrame, toxic_texts: int, clean_texts: int) -> Column:
    """The share of each label's rows to take, so that about the given numbers are left."""
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    return F.when(F.col("toxic"), min(1.0, toxic_texts / max(1, sizes.get(True, 0)))).otherwise(
        min(1.0, clean_texts / max(1, sizes.get(False, 0))))


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   toxic_col: str = "toxic") -> DataFrame:
    """Texts with their labels, as many as training uses.

    The labels are sampled first, so that they are few enough to be broadcast
    and no text is shuffled. Rows without id, text or label are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(toxic_col) == 1).alias("toxic")).dropna()
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000 < _shares(known, TOXIC_TEXTS, CLEAN_TEXTS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", F.col("toxic").cast("int").alias("toxic"))


def train(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic", *,
          toxic_texts: int = TOXIC_TEXTS, clean_texts: int = CLEAN_TEXTS, patterns: int = PATTERNS) -> ToxicityModel:
    """Fit the model on about ``toxic_texts`` and ``clean_texts`` labelled texts, chosen by a hash.

    Labels (1 or 0) serve to find word parts as further voters, and vote
    themselves. Null texts and labels are left out. Without labels of both kinds
    the voters are the fixed lists alone.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select((F.col(toxic_col) == 1).alias("toxic"), F.col(text_col).alias("text")).dropna()
    share = _shares(rows, toxic_texts, clean_texts)
    ensure_checkpoint_dir(labelled.sparkSession)
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000 < share).checkpoint()
    found = _telling_parts(sample, patterns)
    voters = Voters(found)

    @F.arrow_udf("array<int>")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(voters(t.as_py())) for t in texts], pa.list_(pa.int32()))

    said = sample.select(vote("text").alias("votes"), "toxic").collect()
    # One silent clean text more, so that there is something to fit without any rows.
    votes = np.zeros((len(said) + 1, len(voters.names)), np.bool_)
    for row, r in zip(votes, said):
        row[r["votes"]] = True
    labels = np.array([r["toxic"] for r in said] + [False])
    weights, bias = fit_classifier(votes, estimate_labels(votes, labels))
    return ToxicityModel(found, weights, bias)


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 per text, higher for likelier toxic. A null text scores as an empty one."""
    ship_package(spark)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        voters = Voters(model.patterns)
        for batch in batches:
            logits = [model.bias + sum(model.weights[i] for i in voters(t.as_py() or "")) for t in batch]
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())

    return score(text)
