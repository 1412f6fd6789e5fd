"""Score how toxic documents are by a learned lexicon that also catches misspelled terms.

The lexicon comes from labelled documents: words, and stems that take many endings,
which stand in toxic documents far more often than in others.  It is kept as a trie.
A Levenshtein automaton for all terms at once walks along the trie while it reads a
word, so each letter is read once, however many terms there are.  What a match says
is learned for each term and number of misspelled letters; a match that a quotation
surrounds says less.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.session import write_and_reread

#: Labelled documents used at most, chosen by hash of their id, and terms kept at most.
SAMPLE, TERMS = 8192, 500
#: Terms by which a toxic document counts as explained.
DEPTH = 4
#: A term needs this evidence (natural logarithm of how much likelier it is in toxic documents),
#: this share of all toxic documents, and so many of them.
EVIDENCE, COVERED, FEWEST = 3.0, 0.01, 3
STEM = range(4, 13)
#: Ends a term that must match to the end of a word; others match words with any ending.
END = "$"
#: Documents' worth of belief that a misspelled term says half of what the term says.
BELIEF = 3
#: Words to each side in which quotation marks and reporting words are looked for, and what is left of a quoted match.
WINDOW, QUOTED, REPORTED = 8, 0.3, 0.8
QUOTES = frozenset("\"“”„«»‹›")
#: Words that report speech, in English, German, French and Spanish.
REPORTING = frozenset("said says wrote called calling word term insult quote quoted sagte schrieb nannte wort zitat "
                      "dit écrit appelé mot insulte citation dijo escribió llamó palabra insulto cita".split())
TOKEN = re.compile(r"[^\W_]+|[\"“”„«»‹›]")
REMEMBERED = 300_000


def edits_allowed(term: str) -> int:
    letters = len(term.removesuffix(END))
    if not term.endswith(END):
        return int(letters >= 8)
    return 0 if letters < 5 else 1 if letters < 9 else 2


class Matcher:
    """All terms within their allowed edits, as one automaton whose states are made when a word first needs them."""

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.most, self.term = [0], {}
        for number, term in enumerate(terms):
            node, allowed = 0, edits_allowed(term)
            self.most[0] = max(self.most[0], allowed)
            for letter in term.removesuffix(END):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.most.append(0)
                node = self.children[node][letter]
                self.most[node] = max(self.most[node], allowed)
            self.term[node, term.endswith(END)] = number, allowed
        self.steps: dict[tuple, tuple] = {}
        self.known: dict[str, tuple[int, int] | None] = {}
        self.start = self._closed({0: 0})

    def _closed(self, places: dict[int, int]) -> tuple:
        """Fewest edits at each node, after any letters that the word may lack."""
        waiting = list(places)
        for node in waiting:
            for child in self.children[node].values():
                edits = places[node] + 1
                if edits <= self.most[child] and edits < places.get(child, 9):
                    places[child] = edits
                    waiting.append(child)
        return tuple(sorted(places.items()))

    def _step(self, state: tuple, letter: str) -> tuple:
        places: dict[int, int] = {}
        for node, edits in state:
            moves = [(child, edits + (found != letter)) for found, child in self.children[node].items()] + [(node, edits + 1)]
            for to, cost in moves:
                if cost <= self.most[to] and cost < places.get(to, 9):
                    places[to] = cost
        return self._closed(places)

    def _ends(self, state: tuple, whole: bool) -> list[tuple[int, int]]:
        """Edits and number of the terms that end here."""
        ends = [(edits, *self.term[node, whole]) for node, edits in state if (node, whole) in self.term]
        return [(edits, number) for edits, number, allowed in ends if edits <= allowed]

    def find(self, word: str) -> tuple[int, int] | None:
        """Edits and number of the closest term, or None."""
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
                self.steps.clear()
            state, found = self.start, []
            for letter in word:
                if (state, letter) not in self.steps:
                    after = self._step(state, letter)
                    self.steps[state, letter] = after, self._ends(after, False)
                state, stems = self.steps[state, letter]
                found += stems
                if not state:
                    break
            self.known[word] = min(found + self._ends(state, True), default=None)
        return self.known[word]


def said_by_others(words: list[str], at: int) -> float:
    """What is left of a match at this place: little inside quotation marks, less than all beside reporting words."""
    before, after = words[max(0, at - WINDOW):at], words[at + 1:at + 1 + WINDOW]
    left = 1.0
    if not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after):
        left *= QUOTED
    if not REPORTING.isdisjoint(before):
        left *= REPORTED
    return left


@dataclass
class Lexicon:
    """``terms``; ``weights`` by edits and number of the term; ``base`` and ``slope`` turn their sum into log odds."""

    terms: list[str]
    weights: dict[tuple[int, int], float] = field(default_factory=dict)
    base: float = -9.0
    slope: float = 1.0

    def __post_init__(self) -> None:
        self.matcher = Matcher(self.terms)

    def __reduce__(self):
        return Lexicon, (self.terms, self.weights, self.base, self.slope)

    def matches(self, text: str | None) -> dict[tuple[int, int], float]:
        """Each match (edits, term) in a text with the largest part left of it by its surroundings."""
        words = TOKEN.findall((text or "").lower())
        found = {w: m for w in set(words) if (m := self.matcher.find(w))} if self.terms else {}
        out: dict[tuple[int, int], float] = {}
        if found:
            for at, word in enumerate(words):
                if word in found:
                    out[found[word]] = max(out.get(found[word], 0.0), said_by_others(words, at))
        return out

    def weight(self, text: str | None) -> float:
        return sum(self.weights.get(m, 0.0) * left for m, left in self.matches(text).items())

    def score(self, text: str | None) -> float:
        odds = self.base + self.slope * self.weight(text)
        return 1 / (1 + exp(-max(-30.0, min(30.0, odds))))


def evidence(toxic: float, others: float, all_toxic: int, all_others: int) -> float:
    return log((toxic + 0.5) / (all_toxic + 1)) - log((others + 0.5) / (all_others + 1))


def _count(sample: DataFrame, of, kind: str) -> DataFrame:
    """How many toxic and other documents have each item that ``of`` finds in a text."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for label, text in zip(batch["label"], batch["text"]):
                found[int(label > 0)].update(of(text))
            items = list(found[0].keys() | found[1].keys())
            yield pd.DataFrame({"item": items, "toxic": [found[1][i] for i in items], "others": [found[0][i] for i in items]})

    return sample.mapInPandas(count, f"item {kind}, toxic long, others long").groupBy("item").agg(
        F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))


def stems(text: str | None) -> set[str]:
    """Every word, marked as whole, and its beginnings."""
    words = {w for w in TOKEN.findall((text or "").lower()) if len(w) >= STEM[0]}
    return {w + END for w in words} | {w[:n] for w in words for n in STEM if n <= len(w)}


def chosen_terms(found: list[list[str]], fewest: float) -> list[str]:
    """Terms that together explain toxic documents, given the candidates in each of them.

    The next term is always the one in most documents that still lack ``DEPTH``
    terms, and the longest of those.  So the rare words of a text that occurs in many
    copies are not taken: the terms that it shares with others explain it already.
    """
    lacking = dict.fromkeys(range(len(found)), DEPTH)
    inside: dict[str, list[int]] = {}
    for doc, terms in enumerate(found):
        for term in terms:
            inside.setdefault(term, []).append(doc)
    gain, kept = {term: len(docs) for term, docs in inside.items()}, []
    while gain and len(kept) < TERMS:
        term = max(gain, key=lambda t: (gain[t], len(t), t))
        if gain[term] < fewest:
            break
        kept.append(term)
        for doc in inside[term]:
            lacking[doc] -= 1
            if not lacking[doc]:
                for other in found[doc]:
                    if other in gain:
                        gain[other] -= 1
        for other in [t for t in gain if t.startswith(term.removesuffix(END)) or term.startswith(t.removesuffix(END))]:
            del gain[other]
    return kept


def calibrated(weights: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Base and slope of the logistic curve from weights to labels, held back a little where a cut parts them exactly."""
    x = np.stack([np.ones(len(weights)), weights], axis=1)
    held, line = np.diag([1e-3, 1e-1]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line += np.linalg.solve((x.T * (p * (1 - p))) @ x + held, x.T @ (labels - p) - held @ line)
    return float(line[0]), float(line[1])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", size: int = SAMPLE) -> Lexicon:
    """Learn from at most ``size`` labelled documents.

    Null ids, null labels and labels without a document are not used.  Without
    toxic documents the lexicon is empty and every score is near 0.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select(
        "doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size)
    # Copies of one text count once: their rare words would pass for terms.
    sample = write_and_reread(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").distinct(), "labelled-texts")
    toxic, others = sample.agg(F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)).first()
    if not toxic:
        return Lexicon([])
    most = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("others") + 0.5) / (others + 1))
    fewest = max(FEWEST, COVERED * toxic)
    candidates = {r["item"] for r in _count(sample, stems, "string").where((F.col("toxic") >= fewest) & (most >= EVIDENCE)).orderBy(
        F.desc("toxic"), F.desc(F.length("item")), "item").limit(20 * TERMS).select("item").collect()}
    held = F.pandas_udf(lambda texts: texts.map(lambda text: sorted(stems(text) & candidates)), "array<string>")
    lexicon = Lexicon(chosen_terms([r[0] for r in sample.where("label > 0").select(held("text")).collect()], fewest))
    found = {tuple(map(int, r["item"].split())): (r["toxic"], r["others"]) for r in _count(
        sample, lambda text: [f"{edits} {term}" for edits, term in lexicon.matches(text)], "string").collect()}
    for term, text in enumerate(lexicon.terms):
        exact = evidence(*found.get((0, term), (0, 0)), toxic, others)
        for edits in range(edits_allowed(text) + 1):
            seen = found.get((edits, term), (0, 0))
            belief = BELIEF if edits else 0
            weight = (sum(seen) * evidence(*seen, toxic, others) + belief * exact / 2) / max(1, sum(seen) + belief)
            lexicon.weights[edits, term] = max(0.0, weight)
    weigh = F.pandas_udf(lambda texts: texts.map(lexicon.weight).astype("float64"), "double")
    weighed = sample.select(weigh("text"), (F.col("label") > 0).cast("double")).toPandas().to_numpy()
    return Lexicon(lexicon.terms, lexicon.weights, *calibrated(weighed[:, 0], weighed[:, 1]))


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> Column:
    """Score of every whole text between 0 and 1; null and empty texts get one as well."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return of(docs[text])
