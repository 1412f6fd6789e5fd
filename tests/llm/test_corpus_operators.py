"""Corpus operators against brute force, exact round trips and planted cases.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from pitchlake.llm import (
    chat,
    components,
    decontamination,
    html_text,
    mixing,
    quality_classifier,
    quality_rules,
    secrets,
    sharding,
    simhash,
    token_counts,
)

DOCS = "doc_id long, text string, lang string, source string, n_words string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "ra", "st", "v", "xi", "do", "m", "pe")]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls in every column, blanks, repeated rows, ties, a long text, and a column named like a result."""
    long = prose(1, 6000)
    rows = [(1, prose(2, 60), "en", "a", "x"), (2, prose(2, 60), "en", "a", "y"), (2, prose(2, 60), "en", "a", "y"),
            (3, None, None, None, None), (None, prose(3, 40), "en", "b", None), (None, prose(4, 40), None, "b", None),
            (4, "", "de", "", ""), (5, " \n\t ", "de", "b", ""), (6, long, "en", "a", "z"), (7, "é ñ 漢", "en", None, "")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def test_rules_measure_repeats_like_brute_force(spark):
    texts = [prose(5, 30), " ".join([prose(6, 10)] * 3), "a b\na b\n\nc", "x " * 50, prose(7, 9) + " y " + prose(7, 9), "# $ &|", None]
    got = {r["i"]: r for r in quality_rules.ledger(
        spark.createDataFrame(list(enumerate(texts)), "i int, text string")).select("row.i", *quality_rules.MEASURES).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (got[i]["n_words"], got[i]["n_repeat_words"], got[i]["n_dup_lines"]) == (
            len(words), len(repeated), len(lines) - len(set(lines)))


def test_rules_keep_rows_and_columns(docs, none):
    judged = quality_rules.ledger(docs)
    assert judged.count() == docs.count()
    kept = quality_rules.filter_documents(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (3, 4, 5, 7)").isEmpty() and kept.where("doc_id = 2").count() == 2
    assert quality_rules.filter_documents(none).isEmpty()
    rules = {r["rule"]: (r["broken"], r["only_this_rule"]) for r in quality_rules.ablation(judged).collect()}
    assert rules["too_few_words"] == (4, 4) and rules["symbols"] == (0, 0)


def test_anchors_cover_all_close_fingerprints(spark):
    r = random.Random(3)
    pairs = []
    for _ in range(200):
        a = r.getrandbits(64)
        b = a
        for bit in r.sample(range(64), r.choice((1, 2))):
            b ^= 1 << bit
        pairs.append([v - (1 << 64) if v >> 63 else v for v in (a, b)])
    rows = spark.createDataFrame(pairs, "a long, b long")
    shared = rows.select(F.size(F.array_intersect(simhash.anchors(F.col("a")), simhash.anchors(F.col("b")))).alias("n"))
    assert shared.agg(F.min("n")).first()[0] >= 1


def test_components_join_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7)]
    found = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_near_duplicates_keep_one_of_each_group(docs, none):
    kept = simhash.keep_one(docs)
    # Texts 1 and 2 are equal, those without words as well; null ids stay apart.
    assert kept.columns == docs.columns and kept.count() == 6
    assert kept.where("doc_id in (2, 4, 5)").isEmpty() and kept.where("doc_id is null").count() == 2
    assert simhash.keep_one(none).isEmpty()


def test_leaks_are_found_through_changed_words(spark, docs, none):
    item = prose(50, 20).split()
    changed = [w if i not in (4, 9, 15) else "changed" for i, w in enumerate(item)]
    rows = spark.createDataFrame(
        [(1, prose(51, 30) + " " + " ".join(item).upper() + ". " + prose(52, 30)), (2, prose(53, 9) + " " + " ".join(changed)),
         (3, prose(54, 400)), (4, " ".join(item[:6])), (5, None), (1, " ".join(item))], "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r["key"], r["item_id"]): (r["words"], r["equal_words"]) for r in decontamination.overlaps(rows, tests).collect()}
    assert found == {(1, 7): (20, 20), (2, 7): (20, 17)}
    assert sorted(r[0] for r in decontamination.remove_leaks(rows, tests).select("doc_id").collect()) == [3, 4, 5]
    assert decontamination.remove_leaks(docs, tests).count() == docs.count()
    assert decontamination.overlaps(none, tests).isEmpty() and decontamination.overlaps(docs, tests.where("item_id < 0")).isEmpty()


def test_short_items_are_found_wherever_words_were_changed(spark):
    item = prose(60, 15).split()
    longer = prose(61, 20).split()
    places = [c for n in range(4) for c in itertools.combinations(range(15), n)]
    # Four changes in the middle of 20 words leave no 15 words in a row that are 80% equal, but the whole is.
    texts = [["changed" if i in c else w for i, w in enumerate(item)] for c in places]
    texts.append(["changed" if i in (5, 10, 13, 14) else w for i, w in enumerate(longer)])
    rows = spark.createDataFrame([(i, " ".join([prose(62, 9), *t, prose(63, 9)])) for i, t in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(longer))], "item_id long, text string")
    found = {r["key"]: (r["item_id"], r["words"] - r["equal_words"]) for r in decontamination.overlaps(rows, tests).collect()}
    assert found == {i: (1, len(c)) for i, c in enumerate(places)} | {len(places): (2, 4)}


def test_budgets_share_what_small_sources_cannot_take():
    assert mixing.budgets({"a": 10, "b": 100, "c": 190}, {"a": 1, "b": 1, "c": 1}) == {"a": 30.0, "b": 135.0, "c": 135.0}
    assert mixing.budgets({}, {}) == {}


def test_budget_is_met_exactly_where_sizes_allow():
    for seed in range(40):
        r = random.Random(seed)
        lengths = sorted(r.sample(range(1, 500), 40))
        counts = [r.randint(1, 6) for _ in lengths]
        budget = r.randint(1000, sum(n * c for n, c in zip(lengths, counts)) * 3 // 4)
        taken = mixing.fit_budget(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts)) and sum(n * t for n, t in zip(lengths, taken)) == budget


def test_short_documents_keep_their_share_beside_a_huge_one():
    lengths, counts = [*range(3, 900, 2), 20_020], [1] * 449 + [1]
    for budget in (30_000, 100_000, 180_000):
        taken = mixing.fit_budget(lengths, counts, budget)
        assert sum(n * t for n, t in zip(lengths, taken)) == budget
        share = (budget - 20_020 * taken[-1]) / sum(lengths[:-1])
        for at in range(0, 440, 40):
            assert abs(sum(taken[at:at + 40]) - 40 * share) <= 5


def test_nearest_sum_below_the_budget_is_found():
    for seed in range(60):
        r = random.Random(seed)
        lengths = sorted(r.sample(range(1, 60), 5))
        counts = [r.randint(1, 3) for _ in lengths]
        sums = {0}
        for n, c in zip(lengths, counts):
            sums = {s + n * k for s in sums for k in range(c + 1)}
        budget = r.randint(0, max(sums))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert sum(n * t for n, t in zip(lengths, taken)) == max(s for s in sums if s <= budget)


def test_mix_is_repeatable_and_capped(docs, none):
    first, again = (sorted(map(str, mixing.mix(d).collect())) for d in (docs, docs.repartition(5)))
    assert first == again and len(first) == docs.count()
    assert mixing.mix(docs).agg(F.max("copies")).first()[0] <= 3
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == mixing.mix(docs, key=F.xxhash64("doc_id", "text", "source")).agg(F.sum("copies")).first()[0]
    assert mixing.mixed_documents(none).isEmpty()


def test_curve_visits_neighbours():
    cells = {sharding.hilbert_index((a, b, c)): (a, b, c) for a in range(16) for b in range(16) for c in range(16)}
    assert sorted(cells) == list(range(4096))
    assert all(sum(abs(x - y) for x, y in zip(cells[i], cells[i + 1])) == 1 for i in range(4095))


def test_shards_have_equal_rows_and_gapless_slots(docs, none):
    found = sharding.shards(docs, 3).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert sorted(len(r["slots"]) for r in found) == [3, 3, 4]
    assert all(r["slots"] == list(range(len(r["slots"]))) for r in found)
    assert sharding.shards(none).isEmpty()


def test_chat_folds_events_and_reads_back(spark):
    marks = "<|im_end|><|im_start|>assistant ok <|| <|n|>"
    events = [(1, 0, 1, "start", "user", None), (1, 1, 1, "delta", None, "hal"), (1, 2, 1, "edit", None, marks),
              (1, 3, 2, "start", "assistant", None), (1, 4, 2, "delta", None, "bad"), (1, 5, 2, "regenerate", None, None),
              (1, 6, 2, "delta", None, "go"), (1, 7, 2, "delta", None, "od\n" + marks), (2, 0, 1, "start", None, None),
              (None, 0, 1, "start", "a\nb", "ignored")]
    log = spark.createDataFrame(events, "conv_id long, seq long, message_id long, event string, role string, text string")
    rendered = chat.render(chat.messages(log))
    turns = {r[0]: [tuple(t) for t in r[1]] for r in rendered.select("conv_id", chat.read_back(chat.full_text())).collect()}
    assert turns == {1: [("user", marks), ("assistant", "good\n" + marks)], 2: [("", "")], None: [("a\nb", "")]}
    one = chat.digests(rendered).where("conv_id = 1").first()
    assert one["loss_sha256"] == hashlib.sha256(("good\n" + marks).encode()).hexdigest()
    assert chat.render(chat.messages(log.where("seq < 0"))).isEmpty()


def test_secrets_known_and_random(spark, docs, none):
    r = random.Random(9)
    chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # Made-up credentials.
    key = "".join(r.choice(chars) for _ in range(64))
    texts = [f"é password = 'hunter22x' and AKIA{'Q7' * 9}", "secret=token:abcdefgh", f"see {key} there", "ab12" * 6,
             "aVeryLongIdentifierNameWithNumber12AndMoreNamesInIt", None]
    found = {r["key"]: r for r in secrets.find(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).select(
        "key", secrets.listed(F.col("known")).alias("known"), secrets.listed(F.col("random")).alias("random")).collect()}
    assert [found[i]["known"] for i in range(6)] == ["assign:2:23,access:29:51", "", "", "hex:0:24", "", ""]
    assert [found[i]["random"] for i in range(6)] == ["", "", "random:4:68", "", "", ""]
    assert secrets.find(docs).count() == docs.count() and secrets.find(none).isEmpty()


def test_random_strings_of_every_alphabet_are_found(spark):
    r = random.Random(10)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [digits + "ABCDEF", upper + digits, lower + digits + "-_", upper + digits + "-_", upper + lower, lower, upper]
    # Made-up credentials.
    texts = ["see " + "".join(r.choice(a) for _ in range(120)) + " there" for a in alphabets]
    found = secrets.find(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {x["key"]: x["s"] for x in found.select("key", secrets.listed(F.col("random")).alias("s")).collect()} == {
        i: "random:4:124" for i in range(len(texts))}


def test_keys_of_usual_length_are_found_among_many_names(spark):
    r = random.Random(11)
    words = ("request handler session default timeout value parser internal message queue update index buffer network address "
             "customer order history payment service factory builder response header version context manager").split()
    names = set()
    while len(names) < 6000:
        some = r.sample(words, r.randint(3, 6))
        number = str(r.randint(1, 99)) if r.random() < 0.5 else ""
        names.add(r.choice(("".join(map(str.title, some)), "_".join(some), "_".join(some).upper(), "-".join(some), "".join(some))) + number)
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    # Made-up credentials.
    keys = ["".join(r.choice(a) for _ in range(n)) for a in (upper + lower + digits, lower + digits, upper + digits, digits + "ABCDEF")
            for n in (20, 24, 32, 40, 64) for _ in range(5)]
    rows = spark.createDataFrame(list(enumerate(keys + sorted(names))), "doc_id int, text string")
    found = [x["key"] for x in secrets.find(rows).where("size(random) > 0 or size(known) > 0").select("key").collect()]
    assert sum(i < len(keys) for i in found) >= 0.9 * len(keys)
    assert sum(i >= len(keys) for i in found) <= 1


def test_chunked_token_counts_equal_the_library(docs):
    counter = token_counts.ChunkedCounter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 300, 10)
    r = random.Random(2)
    texts = [prose(1, 3000), "a" * 4000, "漢字" * 700, " " * 2000, "".join(r.choice("ab é\n漢▁ .") for _ in range(5000)), "ab" * 300 + " x" * 400]
    assert [counter.count(t) for t in texts] == [len(counter.model.encode(t)) for t in texts]
    counts = {r[0]: r[1] for r in docs.where("doc_id > 2").select("doc_id", token_counts.count_tokens(F.col("text"))).collect()}
    assert counts[3] == counts[4] == 0 and counts[6] == len(counter.model.encode(prose(1, 6000)))


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="notice">We use cookies</div><article><h1>Head &amp; line</h1><p>One <b>long</b>   paragraph of text that
    says quite a lot about its subject.<p>Short.<aside>Read more</aside><form>Name <input></form><p>x &lt; y</article>
    <section id="comments"><p>I read this with interest and have a lot to say about it myself.</p></section><footer>&copy;</footer>"""
    assert html_text.main_text(page) == (
        "Head & line\nOne long paragraph of text that says quite a lot about its subject.\nShort.\nx < y")
    menu = "<ul>" + "<li><a href=x>Some page</a>" * 9 + "</ul>"
    text = "<p>" + "</p><p>".join(prose(i, 30) for i in range(4)) + "</p>"
    assert html_text.main_text(f"<body><div>{menu}</div><div>{text}</div></body>") == "\n".join(prose(i, 30) for i in range(4))
    assert [html_text.main_text(h) for h in (None, "", "just text", "<div><nav>x</nav></div>")] == ["", "", "just text", ""]


def test_wrappers_that_only_mention_asides_keep_their_article():
    text = prose(70, 40)
    for shown in ('style="overflow:hidden"', 'aria-hidden="false"', 'class="content has-sidebar"', "class='no-sidebar wide'", 'data-hidden="x"',
                  'class="sidebar-right"', 'title="class=menu hidden"', 'data-role="menu"'):
        assert html_text.main_text(f"<body><div {shown}><p>{text}</p></div></body>") == text, shown
    for aside in ("hidden", 'HIDDEN=""', 'aria-hidden="true"', 'class="wide sidebar"', "id=comments", 'class="cookie-notice"', 'role="menu"',
                  'class="site-footer"', 'class="ad_2"'):
        assert html_text.main_text(f"<body><div {aside}><p>{prose(71, 60)}</p></div><div><p>{text}</p></div></body>") == text, aside


def test_classifier_on_held_out_texts(spark, docs):
    good = [(i, prose(i, 80), 1) for i in range(120)]
    bad = [(i, re.sub(r"(\w+)", r"\1### ", prose(i, 80)), 0) for i in range(120, 200)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    voters = quality_classifier.fit_sample(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    scored = rows.where(quality_classifier.held_out(F.col("doc_id"))).select("quality", quality_classifier.score(rows, voters).alias("s"))
    assert scored.where((F.col("s") >= 0.3) != (F.col("quality") == 1)).isEmpty() and scored.count() > 20
    scores = [r[0] for r in docs.select(quality_classifier.score(docs, voters)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    empty = quality_classifier.fit_sample(docs.select("doc_id", "text"), rows.select("doc_id", "quality").where("doc_id < 0"))
    assert [r[0] for r in docs.select(quality_classifier.score(docs, empty)).collect()] == [0.5] * docs.count()


def test_very_long_random_strings_are_scanned(spark):
    r = random.Random(9)
    text = "x " + "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(100_000))
    found = secrets.find(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(x["start"], x["end"]) for x in found["random"]] == [(2, 100_002)]


def test_articles_survive_wrappers_stray_marks_and_headers():
    body = "<p>" + "A sentence of the article, with some words. " * 8 + "</p>"
    for page in (f"<form action=x><nav><a>Home</a></nav><div>{body}</div></form>", f"<div class='widget'>{body}</div><footer>f</footer>",
                 f"<header>Site</header><article>{body}</article><div class=comments>{body * 9}</div>"):
        assert html_text.main_text(page) == ("A sentence of the article, with some words. " * 8).strip()
    assert html_text.main_text(f"<header>Site</header><article><header><h1>News</h1></header>{body}</article>").startswith("News\n")
    assert len(html_text.main_text("<p>" + "a<b " * 250_000)) == 999_999
