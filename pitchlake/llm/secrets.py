"""Find credentials in text: known forms, and other strings that look random.

Known forms are matched by pattern.  Other long strings of letters and digits are
tested for randomness: the counts of their symbols against an even use of the
alphabet (chi-squared), the number of runs above and below its middle, and the
correlation of neighbours.  Ordinary names often pass these tests too when they are
short, so a string that passes is also compared with ordinary text, which prefers
some letters and seldom changes between small letters, capitals and digits.  How many times
likelier the string is as a random one bounds the probability that ordinary text
looks like it.  Among strings of one alphabet and similar length, those are
reported of which about one in a hundred at most is a false alarm (Benjamini and
Hochberg, 1995).
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log10

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.session import write_and_reread


@dataclass(frozen=True)
class Form:
    """``least`` is the least length of group ``group`` of a match; shorter matches are dropped."""

    name: str
    pattern: str
    group: int
    least: int


FORMS = (
    Form("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Form("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run shorter than 24 never counts, so it need not be matched first.
    Form("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = Form("random", r"[A-Za-z0-9+/_-]{20,}", 0, 20)

#: Encodings from the narrowest: its symbols in order, and what a string of it must match.
ENCODINGS = (
    ("0123456789abcdef", r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$"),
    ("0123456789ABCDEF", r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"^[A-Z]+$"),
    ("abcdefghijklmnopqrstuvwxyz", r"^[a-z]+$"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$"),
    ("0123456789abcdefghijklmnopqrstuvwxyz", r"^(?=.*[a-z])[0-9a-z]+$"),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"^(?=.*[A-Z])[0-9A-Z]+$"),
    ("0123456789abcdefghijklmnopqrstuvwxyz+/", r"^(?=.*[a-z])[0-9a-z+/_-]+$"),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ+/", r"^(?=.*[A-Z])[0-9A-Z+/_-]+$"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", r"^[A-Za-z]+$"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", r"^[A-Za-z0-9]+$"),
    # Whatever is left.
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", r"^.+$"),
)
SYMBOLS = ENCODINGS[-1][0]
#: Percentages of the letters a to z in European text, with a floor for names and other languages.
LETTERS = (8.0, 1.6, 2.8, 4.2, 13.0, 1.8, 2.2, 3.5, 7.2, 0.6, 1.0, 4.2, 2.6, 7.5, 6.2, 2.4, 0.6, 6.6, 6.6, 7.5, 3.6, 1.2, 1.4, 0.6, 1.2, 0.9)
#: Shares with which a capital, small letter, digit or separator in names is followed by each of these.
FOLLOWS = ((0.7, 0.2, 0.05, 0.05), (0.1, 0.8, 0.05, 0.05), (0.15, 0.15, 0.6, 0.1), (0.3, 0.4, 0.2, 0.1))
#: Strings of at least so many symbols are judged together, up to the next number.
LENGTHS = (20, 28, 40, 64)
#: Largest share of false alarms among the reported strings, and standard errors at which the tests of randomness reject.
FALSE_SHARE = 0.01
MOST_ERRORS = 3.0


def spans(text: Column, form: Form) -> Column:
    """Leftmost matches that do not overlap: ``start`` and ``end`` in code points, and the matched ``text``."""
    pattern = F.lit(form.pattern)
    found = F.arrays_zip(
        F.split(text, form.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("text"),
        F.regexp_extract_all(text, pattern, F.lit(form.group)).alias("value"),
    )
    kind = "array<struct<start:int,end:int,text:string>>"

    def step(at: Column, m: Column) -> Column:
        start = at["at"] + F.length(m["before"])
        end = start + F.coalesce(F.length(m["text"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), end.alias("end"), m["text"].alias("text"))).cast(kind)
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= form.least, F.concat(at["found"], one)).otherwise(at["found"]).alias("found"))

    none = F.array().cast(kind)
    walked = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda at: at["found"])
    return F.when(text.rlike(form.pattern), walked).otherwise(none)


def _sum(values: Column, of=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def _table(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _encoded(found: Column) -> Column:
    """The narrowest encoding that fits a string: its number and symbols.  A step of its own, so that it is sought once per string."""
    symbols, encoding = F.lit(None).cast("string"), F.lit(None).cast("int")
    for i, (own, form) in reversed(list(enumerate(ENCODINGS))):
        fits = found["text"].rlike(form)
        symbols, encoding = F.when(fits, own).otherwise(symbols), F.when(fits, i).otherwise(encoding)
    text = F.filter(F.split(F.translate(found["text"], "-_", "+/"), ""), lambda c: c != "")
    return F.struct(found["start"].alias("start"), found["end"].alias("end"), encoding.alias("encoding"), symbols.alias("alphabet"),
                    text.alias("symbols"))


def _coded(found: Column) -> Column:
    """``values``: places of the symbols in the alphabet of their encoding; ``places``: in that of all symbols."""
    return F.struct(
        found["start"].alias("start"), found["end"].alias("end"), F.length(found["alphabet"]).alias("k"), found["encoding"].alias("encoding"),
        F.transform(found["symbols"], lambda c: F.position(c, found["alphabet"]) - 1).alias("values"),
        F.transform(found["symbols"], lambda c: F.position(c, F.lit(SYMBOLS)) - 1).alias("places"),
    )


def _as_text(places: Column) -> Column:
    """Decimal logarithm of the probability of a string as ordinary text."""
    letters = [log10(x / sum(LETTERS)) for x in LETTERS]
    symbol = _table(letters * 2 + [-1.0] * 10 + [log10(0.5)] * 2)
    follows = _table([log10(x) for row in FOLLOWS for x in row])

    def kind(place: Column) -> Column:
        return F.when(place < 26, 0).when(place < 52, 1).when(place < 62, 2).otherwise(3)

    return _sum(F.transform(places, lambda c, i: F.get(symbol, c) + F.when(
        i > 0, F.get(follows, 4 * kind(F.get(places, i - 1)) + kind(c))).otherwise(0.0)))


def _measured(x: Column) -> Column:
    """Sums that the tests need, each over the symbols of one string."""
    v, k = x["values"], x["k"]
    counts = F.transform(F.array_distinct(v), lambda s: F.size(F.filter(v, lambda y: y == s)))
    return F.struct(
        x["start"].alias("start"), x["end"].alias("end"), k.alias("k"), x["encoding"].alias("encoding"), F.size(v).cast("double").alias("n"),
        _as_text(x["places"]).alias("as_text"),
        _sum(counts, lambda c: c * c).alias("pairs"),
        F.size(F.filter(v, lambda y: 2 * y >= k)).alias("high"),
        (F.size(F.filter(v, lambda y, i: (2 * y >= k) != (2 * F.get(v, i - 1) >= k))) + 1).alias("runs"),
        _sum(v).alias("sum"), _sum(v, lambda y: y * y).alias("squares"),
        _sum(F.transform(v, lambda y, i: F.coalesce(y * F.get(v, i + 1), y * v[0]))).alias("neighbours"),
    )


def _tested(x: Column) -> Column:
    """``level``: tenths of powers of ten by which it is unlikely that ordinary text looks so random; at most 400.

    ``kind`` numbers the encoding and length with which the string is judged.
    """
    n, k = x["n"], x["k"]
    chi_error = (x["pairs"] * k / n - n - (k - 1)) / F.sqrt(2.0 * (k - 1))
    both = 2.0 * x["high"] * (n - x["high"])
    runs_var = both * (both - n) / (n * n * (n - 1.0))
    runs_error = F.when(runs_var > 0, F.abs(x["runs"] - 1 - both / n) / F.sqrt(runs_var)).otherwise(MOST_ERRORS + 1)
    spread = n * x["squares"] - x["sum"] * x["sum"]
    link = F.when(spread > 0, (n * x["neighbours"] - x["sum"] * x["sum"]) / spread).otherwise(1.0)
    random = (chi_error <= MOST_ERRORS) & (runs_error <= MOST_ERRORS) & (F.abs(link + 1 / (n - 1.0)) * F.sqrt(n) <= MOST_ERRORS)
    # The encoding was chosen by the string itself, which each of them may have made likelier.
    likelier = -n * F.log10(k.cast("double")) - x["as_text"] - log10(len(ENCODINGS))
    level = F.when(random, F.greatest(F.lit(0.0), F.least(F.lit(400.0), 10 * likelier))).otherwise(0.0)
    length = sum((n >= least).cast("int") for least in LENGTHS[1:])
    return F.struct(x["start"].alias("start"), x["end"].alias("end"), F.floor(level).cast("int").alias("level"),
                    (x["encoding"] * len(LENGTHS) + length).alias("kind"))


def randomness(text: Column) -> Column:
    """Long strings with the ``level`` at which they look random."""
    found = spans(text, CANDIDATE)
    for step in (_encoded, _coded, _measured, _tested):
        found = F.transform(found, step)
    return found


def least_levels(tested: DataFrame) -> list[int]:
    """For each kind, the lowest level at which no more than ``FALSE_SHARE`` of the reported strings are expected to be ordinary text.

    ``tested`` has the arrays of ``randomness`` in ``tested``; only a count per kind and level (at most 401 levels) is gathered.
    """
    levels = tested.select(F.explode("tested").alias("x")).groupBy("x.kind", "x.level").agg(F.count("*").alias("n"))
    by_kind = Window.partitionBy("kind").orderBy(F.desc("level"))
    all_strings = F.sum("n").over(by_kind.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    enough = levels.select("kind", "level", F.sum("n").over(by_kind).alias("above"), all_strings.alias("m")).where(
        F.col("m") * F.pow(F.lit(10.0), -F.col("level") / 10) <= FALSE_SHARE * F.col("above"))
    found = dict(enough.groupBy("kind").agg(F.min("level")).collect())
    return [found.get(kind, 401) for kind in range(len(ENCODINGS) * len(LENGTHS))]


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``key`` with ``known`` and ``random``: arrays of ``start``, ``place`` of the form, ``end`` and ``form``.

    Places are code points over the whole text, ends exclusive; both arrays are
    in order of start and form.  Random strings inside a known one are left out.
    A null text has no secrets; repeated rows each get a row.  Texts are read
    once; what is stored between the two steps has no text in it.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def named(found: Column, form: Form, place: int) -> Column:
        return F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit(place).alias("place"), x["end"].alias("end"), F.lit(form.name).alias("form")))

    known = F.concat(*[named(spans(body, form), form, i) for i, form in enumerate(FORMS)])
    tested = write_and_reread(
        docs.select(F.col(key).alias("key"), F.sort_array(known).alias("known"), randomness(body).alias("tested")), "strings")
    bars = F.array(*[F.lit(level) for level in least_levels(tested)])
    new = F.filter("tested", lambda x: (x["level"] >= F.get(bars, x["kind"])) & ~F.exists(
        "known", lambda k: (k["start"] <= x["start"]) & (k["end"] >= x["end"])))
    return tested.select("key", "known", named(new, CANDIDATE, len(FORMS)).alias("random"))


def listed(found: Column) -> Column:
    """Spans as ``form:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["form"], x["start"], x["end"])), ",")
