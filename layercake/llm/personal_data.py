"""Personal data in text: exact patterns, and identifiers learned from labelers that vote.

All work is in DataFrame functions. Only counts by vote and feature reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.session import checkpoint_dir

# Possessive quantifiers and the look-behinds keep the time of long runs of letters or digits linear
# and change no match: what follows each of them can't be part of what it takes.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IDENTIFIER = r"(?<![A-Za-z0-9])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9][A-Za-z0-9_/+-]{7,}+"
KINDS = ("email", "ip", "card", "phone", "identifier")
#: Names that stand before a credential or an account number.
NAMES = ("account", "api_key", "apikey", "auth", "iban", "key", "passport", "passwd", "password", "pin", "pwd", "secret", "ssn", "token")
CONTEXT = 24
MASKS = "<{}>"


def matches(text: Column, pattern: str) -> Column:
    """Every match as (start, end, value, before), in code points; before is the text just ahead of it."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    step = F.aggregate(
        F.filter(found, lambda m: m["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("at"),
            F.array_append(
                done["spans"],
                F.struct(
                    (done["at"] + F.length(m["gap"])).alias("start"),
                    (done["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("end"),
                    m["value"].alias("value"),
                    F.right(m["gap"], F.lit(CONTEXT)).alias("before"),
                ),
            ).alias("spans"),
        ),
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), step["spans"]).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the end, every second digit is doubled and its digits added."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda total, k: total + F.when(k % 2 == 1, _nth(digits, k)).otherwise(2 * _nth(digits, k) - 9 * (_nth(digits, k) > 4).cast("int")),
    )
    return total % 10 == 0


def _nth(digits: Column, k: Column) -> Column:
    return F.substring(digits, -k, F.lit(1)).cast("int")


def _spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def pattern_spans(text: Column) -> Column:
    """Email addresses, IPv4 addresses, card numbers and phone numbers, by start and then kind."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    ip = F.filter(matches(text, IP), lambda m: F.regexp_like(m["value"], F.lit(rf"^{part}(?:\.{part}){{3}}$")))
    card = F.filter(matches(text, CARD), lambda m: F.length(_digits(m["value"])).between(14, 19) & _luhn(_digits(m["value"])))
    phone = F.filter(matches(text, PHONE), lambda m: F.length(_digits(m["value"])).between(10, 15))
    return F.array_sort(F.concat(*map(_spans, KINDS, (matches(text, EMAIL), ip, card, phone))))


def _votes(candidate: Column) -> dict[str, Column]:
    """The labelers, each with its own view of a candidate."""
    value, before = candidate["value"], F.lower(candidate["before"])
    return {
        "by_pattern": F.regexp_like(value, F.lit(r"^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})$")),
        "by_name": F.regexp_like(before, F.lit(rf"(?:{'|'.join(NAMES)})[^a-z0-9]*$")),
        "by_context": F.regexp_like(before, F.lit(r"[=:]\s*[\"']?$")),
    }


def _features(candidate: Column) -> dict[str, Column]:
    """What the span classifier sees of a candidate: few values each."""
    value = candidate["value"]
    return {
        "length": F.least(F.length(value) / 8, F.lit(4)).cast("int"),
        "digits": (4 * F.length(_digits(value)) / F.length(value)).cast("int"),
        "joined": F.regexp_like(value, F.lit("[_/+-]")).cast("int"),
        "assigned": F.regexp_like(candidate["before"], F.lit(r"[=:\"'#]\s*$")).cast("int"),
    }


def labeler_posteriors(counts: dict[tuple[bool, ...], int], rounds: int = 200) -> dict[tuple[bool, ...], float]:
    """The chance that a candidate with these votes is an identifier, by expectation-maximisation.

    Each labeler is right with its own rate on either side, independently of the
    others. Starts from the majority; ``counts`` has the number of candidates for each set of votes.
    """
    chance = {votes: 0.9 if 2 * sum(votes) > len(votes) else 0.1 for votes in counts}
    total = sum(counts.values())
    for _ in range(rounds):
        sides = []
        for side in (True, False):
            weight = {v: n * (chance[v] if side else 1 - chance[v]) for v, n in counts.items()}
            mass = sum(weight.values())
            rates = [(sum(w for v, w in weight.items() if v[k]) + 0.5) / (mass + 1) for k in range(len(next(iter(counts))))]
            sides.append(((mass + 0.5) / (total + 1), rates))
        for votes in counts:
            yes, no = (p * math.prod(r if v else 1 - r for v, r in zip(votes, rates, strict=True)) for p, rates in sides)
            chance[votes] = yes / (yes + no)
    return chance


def span_classifier(candidates: DataFrame) -> Callable[[Column], Column]:
    """The log odds that a candidate is an identifier by its features, learned from the votes on all candidates ``c``."""
    votes, features = _votes(F.col("c")), _features(F.col("c"))
    seen = candidates.select(*(v.alias(k) for k, v in votes.items()), *(f.alias(k) for k, f in features.items()))
    # At most 8 sets of votes times 5 lengths, 5 shares of digits and 4 signs.
    rows = seen.groupBy(*votes, *features).count().collect()
    if not rows:
        return lambda candidate: F.lit(0.0)
    counts: dict[tuple[bool, ...], int] = {}
    for r in rows:
        own = tuple(r[k] for k in votes)
        counts[own] = counts.get(own, 0) + r["count"]
    chance = labeler_posteriors(counts)
    yes = sum(n * chance[v] for v, n in counts.items())
    no = sum(counts.values()) - yes
    weights = {}
    for name in features:
        for level in {r[name] for r in rows}:
            own = [(r["count"], chance[tuple(r[k] for k in votes)]) for r in rows if r[name] == level]
            on, off = sum(n * p for n, p in own), sum(n * (1 - p) for n, p in own)
            weights[name, level] = math.log((on + 0.5) / (yes + 1) / ((off + 0.5) / (no + 1)))

    def odds(candidate: Column) -> Column:
        total = F.lit(math.log((yes + 0.5) / (no + 0.5)))
        for name, value in _features(candidate).items():
            for level in sorted(k for n, k in weights if n == name):
                total = total + F.when(value == level, weights[name, level]).otherwise(0.0)
        return total

    return odds


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with base and spans: personal data in every whole text.

    base holds what the patterns find: email, ip, card and phone. spans adds
    identifiers (credentials and account numbers) that overlap none of them. For
    these, a pattern, a list of names and the context vote on each candidate;
    expectation-maximisation estimates how reliable each is, and a classifier
    learned from the result decides. Both are arrays of (start, kind, end) by start
    and kind, in code points with the end exclusive; kind is a place in ``KINDS``.
    A NULL or empty text has none. Repeated rows are kept, other columns not read.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.select(*keep, pattern_spans(text).alias("base"), matches(text, IDENTIFIER).alias("candidates"))
    free = F.filter(
        "candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    )
    found = found.withColumn("candidates", free).checkpoint()
    odds = span_classifier(found.select(F.explode("candidates").alias("c")))
    added = _spans("identifier", F.filter("candidates", lambda c: odds(c) > 0))
    return found.select(*keep, "base", F.array_sort(F.concat("base", added)).alias("spans"))


def span_texts(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping ones, the first."""
    names = F.array(*(F.lit(MASKS.format(kind)) for kind in KINDS))
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts"))).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["kind"]))).alias("parts"),
            )
        ),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)
