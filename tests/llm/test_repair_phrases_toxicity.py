"""Conversation repair, collocations and toxicity against brute force and planted cases.  All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from pitchlake.llm import collocations, conversation_repair as repair, toxicity

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows: str) -> tuple[int, str]:
    """Every way to keep, rerole or delete each turn, with up to two turns inserted in each place."""
    choices = []
    for row in rows:
        whole = 5 * (row in repair.CUT)
        kept = [] if row in repair.WRONG else [(whole, "K", row.lower()), (whole + 1, "R", "u"), (whole + 1, "R", "a")]
        choices.append([(2, "D", ""), *kept])
    inserts = [(5 * len(x), "I" * len(x), x) for x in ("", "u", "a", "ua", "au")]
    spread = [inserts]
    for choice in choices:
        spread += [choice, inserts]
    ways = (tuple(map("".join, zip(*[(a, r) for _, a, r in way]))) + (sum(c for c, *_ in way),) for way in itertools.product(*spread))
    return min((cost, audit) for audit, roles, cost in ways if SOUND.fullmatch(roles))


def test_repairs_are_the_cheapest_of_all_edits():
    r = random.Random(1)
    for rows in ["", "a", "su", "uu", "oA", "1u", *("".join(r.choice("suaoSUAO0123") for _ in range(3)) for _ in range(25))]:
        assert repair.lightest([repair.derive(rows)]) == cheapest(rows), rows


def test_segments_join_to_the_repair_of_the_whole():
    r = random.Random(2)
    for _ in range(30):
        rows = "".join(r.choice("suauauaAU2o") for _ in range(12))
        assert repair.lightest([repair.derive(rows[i:i + 3]) for i in range(0, 12, 3)]) == repair.lightest([repair.derive(rows)])


def test_damaged_turns_are_found_and_mended(spark, monkeypatch):
    monkeypatch.setattr(repair, "SEGMENT", 2)
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "Why?"), (1, 5, "user", "So."),
            (2, None, None, None), (None, 0, "user", "Hm"), (None, 1, "tool", "x!")]
    numbered = repair.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.find_repairs(numbered).collect()}
    assert found == {1: (2, 0, 1, 0, 2, 3, "KKDKR"), 2: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 1, 1, 4, "DD")}
    mended = repair.apply_repairs(numbered, repair.find_repairs(numbered)).where("conv_id = 1").orderBy("at").collect()
    assert [(r["role"], r["text"]) for r in mended] == [("user", "Hi."), ("assistant", "Yes."), ("user", "Why?"), ("assistant", "So.")]
    assert repair.find_repairs(repair.number_turns(numbered.where("place < 0"))).isEmpty()


def test_phrases_are_counted_like_brute_force(spark):
    r = random.Random(3)
    rows = [(r.choice(["en", "de", None]), " ".join(r.choice(["New", "york", "city", "a", "b.", "c,", "\t d"]) for _ in range(r.choice([0, 5, 80]))))
            for _ in range(120)] + [("en", None), ("fr", "")]
    counts: Counter = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n]", (text or "").lower()):
            words = piece.split()
            counts[lang or "und", ""] += len(words)
            counts.update((lang or "und", " ".join(words[i:i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for shards in (1, 2):
        found = {(x["lang"], x["phrase"]): x["n"] for x in collocations.count_phrases(docs, shards=shards).collect()}
        assert found == {phrase: n for phrase, n in counts.items() if n >= 10}
    best = collocations.collocations(docs, top=3).collect()
    assert max(Counter(x["lang"] for x in best).values()) == 3
    assert all(x["score"] == min(10**6 * x["a"] ** 2 // (x["l"] * x["r"]), x["score"]) for x in best)
    assert collocations.collocations(docs.where("lang = 'xx'")).isEmpty()


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_the_automaton_finds_what_edit_distance_finds():
    r = random.Random(4)
    terms = ["".join(r.choice("abc") for _ in range(r.choice([4, 5, 7, 10]))) + toxicity.END for _ in range(12)]
    matcher = toxicity.Matcher(terms)
    for _ in range(3000):
        word = "".join(r.choice("abc") for _ in range(r.randint(1, 11)))
        near = [(d, i) for i, t in enumerate(terms) if (d := distance(word, t[:-1])) <= toxicity.edits_allowed(t)]
        assert matcher.find(word) == min(near, default=None)
    assert toxicity.Matcher(["blorg"]).find("blorgish") == (0, 0) and toxicity.Matcher(["blorg$"]).find("blorgish") is None


def test_toxic_documents_are_told_from_quotations_and_others(spark):
    r = random.Random(5)

    def text(*extra: str) -> str:
        return " ".join([*(r.choice("walking along river stones under quiet evening light".split()) for _ in range(20)), *extra])

    rows = [(i, text("you", r.choice(["blorgface", "snarkwit"])) if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(200)]
    rows += [(900, None, 0), (None, "x", 1), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    score = lexicon.score
    assert score("you blorgfase are here") > 0.3 > score("a quiet river") and score(None) == score("")
    assert score('the word "blorgface" was said') < score("you blorgface")
    assert docs.select(toxicity.score(docs, lexicon)).count() == docs.count()
    assert toxicity.fit(docs, docs.where("toxic = 0")).score("you blorgface") == pytest.approx(0, abs=0.01)
