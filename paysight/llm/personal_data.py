"""Personal data in texts: fixed patterns, and further spans that weak labelers agree on."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.llm.common import keep

#: Patterns by kind, in the order in which kinds are listed. Repetitions are possessive and an e-mail address starts
#: at the beginning of its run of characters, so that long runs take linear time. Neither changes what is found.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to have a chance.
HINTS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9]", "phone": "[+][0-9]"}
#: Number-like places that may be a telephone or card number in another notation.
NUMBER = r"(?<![0-9A-Za-z.,+])[(]?[0-9](?:[ ().\/-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"
#: Words that announce a number in English, German, French and Spanish.
ANNOUNCING = r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|card|visa|mastercard|amex|telefon|handy|anruf|karte|portable|appel|carte|telefono|movil|tarjeta)\b[^0-9]{0,12}$"
#: What stands before numbers that identify no person: amounts, assignments, dates, versions, references.
IMPERSONAL = r"(?i)(?:[=$€£#\"'/]|\b(?:id|no|nr|isbn|version|page|total|date|ref|order))[ .:]{0,3}$"
CONTEXT = 24


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    weighed = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.floor(d.cast("int") * 2 / 10) + d.cast("int") * 2 % 10).cast("int"))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(IP_PARTS),
        "card": F.length(digits).between(12, 19) & _passes_luhn(digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """(``start``, ``end``, ``value``) of each match, in code points.

    The text between two matches comes from splitting at the pattern, so lengths add up to the positions.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def follow(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        match = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

    placed = F.aggregate(F.filter(parts, lambda p: p["value"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("found")), follow)["found"]
    return F.when(text.rlike(hint), placed).otherwise(none)


def _spans(text: Column) -> Column:
    """Valid matches of the fixed patterns as (``start``, ``place``, ``end``, ``kind``), in that order."""
    def of(kind: str, place: int) -> Column:
        valid = F.filter(_matches(text, PATTERNS[kind], HINTS[kind]), lambda m: _is_valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.array_sort(F.concat(*(of(kind, place) for place, kind in enumerate(PATTERNS))))


def _numbers(text: Column) -> Column:
    """Number-like places with the text around them."""
    return F.transform(_matches(text, NUMBER, "[0-9]"), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT))).alias("before")))


def _votes(number: Column) -> list[Column]:
    """Votes of the labelers on a number: 1 personal, -1 not, 0 none."""
    value, before = number["value"], number["before"]
    grouped = value.rlike(r"^[(]?[0-9]{2,5}[)]?[ .\/-]{1,2}[0-9]{2,4}([ .-][0-9]{2,4})+$")
    pattern = F.when(grouped | _is_valid("card", value), 1).when(~value.rlike("[^0-9]"), -1).otherwise(0)
    gazetteer = F.when(before.rlike(ANNOUNCING), 1).otherwise(0)
    context = F.when(before.rlike(IMPERSONAL), -1).when(before.rlike(r"[\p{L}][.,:;]?\s$"), 1).otherwise(0)
    return [pattern, gazetteer, context]


def _features(number: Column) -> Column:
    digits = F.length(_digits(number["value"]))
    return F.array(*(v.cast("double") for v in _votes(number)), digits.between(9, 15).cast("double"),
                   (F.length(number["value"]) - digits).cast("double"), number["value"].startswith("(").cast("double"))


def labeler_agreement(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that a span is personal for each pattern of votes, by expectation-maximisation.

    ``patterns`` counts how often each pattern of votes occurs, so the cost depends on the number of labelers, not on
    the number of spans. A labeler's reliability is how often it gives each vote on personal and on other spans. The
    majority vote is the first guess; one added count per vote keeps every reliability above zero.
    """
    personal = {p: 0.5 + 0.4 * (sum(p) > 0) - 0.4 * (sum(p) < 0) for p in patterns}
    for _ in range(rounds):
        weight = {c: sum(n * abs(1 - c - personal[p]) for p, n in patterns.items()) for c in (0, 1)}
        given = {(c, i, v): (1 + sum(n * abs(1 - c - personal[p]) for p, n in patterns.items() if p[i] == v)) / (3 + weight[c])
                 for c in (0, 1) for i in range(len(next(iter(patterns)))) for v in (-1, 0, 1)}
        odds = {p: math.log((1 + weight[1]) / (1 + weight[0])) + sum(math.log(given[1, i, v] / given[0, i, v]) for i, v in enumerate(p))
                for p in patterns}
        personal = {p: 1 / (1 + math.exp(-max(min(o, 50.0), -50.0))) for p, o in odds.items()}
    return personal


def _number_classifier(numbers: DataFrame) -> list[float]:
    """Coefficients and, last, the intercept of a classifier for numbers, trained on the labelers' joint opinion."""
    voted = numbers.select(F.array(*_votes(F.col("n"))).alias("votes"), _features(F.col("n")).alias("features"))
    counted = keep(voted.groupBy("votes", "features").agg(F.count("*").cast("double").alias("uses")), "personal-data")
    patterns = {tuple(r["votes"]): int(r["uses"]) for r in counted.groupBy("votes").agg(F.sum("uses").alias("uses")).collect()}
    if not patterns:
        return []
    agreed = labeler_agreement(patterns)
    if len({round(p, 3) for p in agreed.values()}) == 1:
        return []
    personal = F.element_at(F.create_map(*(x for p, q in agreed.items() for x in (F.array_join(F.array(*map(F.lit, p)), ","), F.lit(q)))),
                            F.array_join("votes", ","))
    # A span that is personal with probability p counts as p personal and 1 - p other spans.
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), personal.alias("share")), F.struct(F.lit(0.0).alias("label"), (1 - personal).alias("share"))))
    training = counted.select(array_to_vector("features").alias("features"), "uses", both.alias("s")).select(
        "features", "s.label", (F.col("uses") * F.col("s.share")).alias("weight"))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(training)
    return [*model.coefficients.toArray().tolist(), model.intercept]


def personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card and telephone numbers.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id`` and two arrays of (``kind``, ``start``, ``end``), by start
    and then kind: ``base`` has the valid matches of the fixed patterns, ``spans`` has those and the added ones.
    Positions are code points, ends exclusive. Null counts as empty. Repeated rows come back repeated.

    The added spans are numbers in notations that the patterns miss. Labelers vote on every number: its form, words
    that announce a number, and what stands before it. Their reliabilities are estimated from how they agree over all
    documents, and a classifier trained on the result decides. A number that overlaps a fixed match is never added.
    """
    text = F.coalesce("text", F.lit(""))
    found = keep(docs.select("doc_id", _spans(text).alias("base"), _numbers(text).alias("numbers")), "personal-data")
    free = F.filter("numbers", lambda n: ~F.exists("base", lambda b: (b["start"] < n["end"]) & (n["start"] < b["end"])))
    weights = _number_classifier(found.select(F.explode("numbers").alias("n")))

    def is_personal(number: Column) -> Column:
        if not weights:
            return F.lit(False)
        score = F.aggregate(F.zip_with(_features(number), F.array(*map(F.lit, weights[:-1])), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
        digits = _digits(number["value"])
        return (score + weights[-1] > 0) & (_is_valid("card", number["value"]) | F.length(digits).between(9, 15))

    def labelled(number: Column) -> Column:
        is_card = _is_valid("card", number["value"])
        kinds = list(PATTERNS)
        return F.struct(number["start"].alias("start"), F.when(is_card, kinds.index("card")).otherwise(kinds.index("phone")).alias("place"),
                        number["end"].alias("end"), F.when(is_card, "card").otherwise("phone").alias("kind"))

    spans = F.array_sort(F.concat("base", F.transform(F.filter(free, is_personal), labelled)))
    plain = lambda c: F.transform(c, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", plain(F.col("base")).alias("base"), plain(spans).alias("spans"))
