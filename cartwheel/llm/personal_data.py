"""Finds and redacts personal data in documents, with Spark's own functions only.

Four strict patterns with checks give sure spans. Broad generators propose anything that looks like
a number or an address, overlaps included; boosted decision trees judge the proposals by their format and
edges, and those above a calibrated threshold are added to the sure spans. The trees learn from proposals
that a sure span, an announcing word or their own format tells right or wrong, and judge the others. They don't see the
announcing words, so a format that is often announced is found without one too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table
from cartwheel.llm.syncmers import let
from cartwheel.sources.storage import stage_table

#: Kinds in the order in which spans of one start are listed, with their patterns. Possessive repeats and
#: starts at the edge of a run match the same strings as plain ones, in time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?=(?:[0-9][ -]?){13}[0-9])[0-9]++(?:[ -][0-9]++)*+",  # shorter runs can't be cards
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "grouped": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|(?<![0-9])[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
    "compact": r"(?<![0-9])[0-9]{7,}+",
    "address": r"(?:\G|(?<![^\s@()<>\[\]:;,\"\\]))[^\s@()<>\[\]:;,\"\\]++ ?(?:@|[(\[](?i:at)[)\]]) ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
}
#: Words that announce personal data, in the languages of the corpus.
HINTS = r"(?i)\b(?:tel|phone|call|fax|mobile|card|visa|mail|contact|telefon|karte|carte|tarjeta|correo)\W*$"
AROUND = 16
#: Matches listed at once: adding to a list copies it, so long lists are put together from short ones.
GROUP = 256
FOLDS = 2


def found(text: Column, pattern: str, sign: str) -> Column:
    """All matches of ``pattern`` as structs (start, end, value, before, after), in code points, end exclusive.

    ``sign``: a pattern that every text with a match has; others are not searched.
    """
    def spans(both: Column) -> Column:
        gaps, values = both["gaps"], both["values"]
        def listed_from(begin: Column, some: Column) -> Column:
            start = F.struct(begin.alias("end"), F.array().cast(SPANS).alias("spans"))
            return F.aggregate(some, start, step)

        def step(state: Column, pair: Column) -> Column:
            begin = state["end"] + F.length(pair["gap"])
            end = begin + F.length(pair["value"])
            span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(AROUND)).alias("before"), F.left(pair["next"], F.lit(1)).alias("after"))
            return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

        def join(state: Column, some: Column) -> Column:
            return let(listed_from(state["end"], some), lambda new: F.struct(new["end"].alias("end"), F.concat(state["groups"], F.array(new["spans"])).alias("groups")))

        rows = F.transform(values, lambda v, i: F.struct(v.alias("value"), F.get(gaps, i).alias("gap"), F.get(gaps, i + 1).alias("next")))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(GROUP))
        groups = let(rows, lambda r: F.transform(firsts, lambda first: F.slice(r, first, F.lit(GROUP))))
        none = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPANS}>").alias("groups"))
        return F.aggregate(groups, none, join, lambda state: F.flatten(state["groups"]))

    both = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))
    return F.when(text.rlike(sign), let(both, spans)).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start: int, end: int, value: string, before: string, after: string>>"
#: What a text must hold to have a match of each pattern or generator.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]", "grouped": "[0-9]{3}[ .-][0-9]{3}", "compact": "[0-9]{7}", "address": r"@|[(\[](?i:at)[)\]]"}


def small(part: Column) -> Column:
    """True for digits whose value is at most 255."""
    short = F.ltrim(part, F.lit("0"))
    return (F.length(short) < 3) | (F.length(short) == 3) & (short <= "255")


def digits(value: Column) -> Column:
    """The digits of a string."""
    return F.regexp_replace(value, "[^0-9]", "")


#: The check that a match of each pattern must pass.
CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), small),
    "card": lambda v: F.length(digits(v)).between(14, 19) & F.call_function("luhn_check", digits(v)),
    "phone": lambda v: F.length(digits(v)).between(10, 15),
}


def features(kind: str, span: Column) -> Column:
    """A proposal's format and surroundings as a few small numbers, so that like proposals can be counted."""
    value, number = span["value"], digits(span["value"])

    def edge(c: Column) -> Column:
        return F.when(F.coalesce(c, F.lit("")).rlike(r"^\s?$"), 0).when(c.rlike(r"[\p{L}\p{N}_=\"']"), 2).otherwise(1)

    dots = F.length(value) - F.length(F.replace(value, F.lit("."), F.lit("")))
    return F.array(
        F.lit(list(GENERATORS).index(kind)),
        F.least(F.length(number), F.lit(20)),
        F.least(dots, F.lit(4)),
        F.least(F.length(F.regexp_replace(value, "[^ ()-]", "")), F.lit(5)),
        value.startswith("+").cast("int"),
        F.when(F.length(number).between(13, 19), F.call_function("luhn_check", number).cast("int")).otherwise(F.lit(2)),
        F.when((dots == 3) & value.rlike(r"^[0-9.]+$"), F.forall(F.split(value, r"\."), small).cast("int")).otherwise(F.lit(2)),
        edge(F.right(span["before"], F.lit(1))),
        edge(span["after"]),
        value.rlike(r"^[0-9]{1,3}([ .][0-9]{3})+$").cast("int"),
    )


def told(proposal: Column, sure: Column) -> Column:
    """True for a proposal known to be right, false for one known to be wrong, null where nothing tells.

    Right: a sure span overlaps it, an announcing word stands before a sound format, or the at sign is spelt out
    in brackets. Wrong: a number inside a word or of a length that no phone or card has, and, unannounced, a bare run
    of digits or a count with its thousands apart.
    """
    kind, size, _, _, plus, luhn, _, before, after, thousands = (F.get(proposal["features"], F.lit(i)) for i in range(10))
    address = kind == list(GENERATORS).index("address")
    sound = address | (before < 2) & (after < 2) & (size.between(7, 12) | (luhn == 1))
    bare = (kind == list(GENERATORS).index("compact")) & (plus == 0) | (thousands == 1)
    return F.when(sure | sound & proposal["announced"] | address & proposal["bracketed"], True).when(~sound | bare, False)


@dataclass(frozen=True)
class Judge:
    """Boosted trees of depth two over the features, their start value and the least accepted sum."""

    start: float
    trees: list[tuple[int, int, tuple[int, int, float, float], tuple[int, int, float, float]]]
    threshold: float

    def total(self, x: Column) -> Column:
        """The trees' sum for a column of features."""
        def leaf(branch: tuple[int, int, float, float]) -> Column:
            feature, cut, low, high = branch
            return F.when(F.get(x, F.lit(feature)) <= cut, low).otherwise(high)

        total = F.lit(self.start)
        for feature, cut, low, high in self.trees:
            total = total + F.when(F.get(x, F.lit(feature)) <= cut, leaf(low)).otherwise(leaf(high))
        return total


def boosted(x: np.ndarray, yes: np.ndarray, no: np.ndarray, rounds: int = 30, rate: float = 0.4) -> tuple[float, list]:
    """Gradient boosting with logistic loss on distinct feature rows that were counted ``yes`` and ``no`` times."""
    start = float(np.log((yes.sum() + 1) / (no.sum() + 1)))
    total, trees = np.full(len(x), start), []

    def leaf(rows: np.ndarray) -> float:
        p = 1 / (1 + np.exp(-total[rows]))
        n = (yes + no)[rows]
        return float(rate * np.clip((yes[rows] - n * p).sum() / ((n * p * (1 - p)).sum() + 1), -2, 2))  # sure rows have no curvature to slow a step

    def split(rows: np.ndarray) -> tuple[int, int]:
        p = 1 / (1 + np.exp(-total[rows]))
        n = (yes + no)[rows]
        slope, curve = yes[rows] - n * p, n * p * (1 - p)
        best = (-1.0, 0, 0)
        for feature in range(x.shape[1]):
            for cut in np.unique(x[rows, feature])[:-1]:
                low = x[rows, feature] <= cut
                gain = sum(slope[s].sum() ** 2 / (curve[s].sum() + 1) for s in (low, ~low))
                best = max(best, (float(gain), feature, int(cut)))
        return best[1:]

    for _ in range(rounds):
        feature, cut = split(np.arange(len(x)))
        branches = []
        for side in (x[:, feature] <= cut, x[:, feature] > cut):
            rows = np.flatnonzero(side)
            f, c = split(rows) if len(rows) else (0, 0)
            branches.append((f, c, leaf(rows[x[rows, f] <= c]), leaf(rows[x[rows, f] > c])))
        trees.append((feature, cut, *branches))
        for side, (f, c, low, high) in zip((x[:, feature] <= cut, x[:, feature] > cut), branches):
            total = total + side * np.where(x[:, f] <= c, low, high)
    return start, trees


def summed(x: np.ndarray, start: float, trees: list) -> np.ndarray:
    """The trees' sum for each row of features."""
    total = np.full(len(x), start)
    for feature, cut, *branches in trees:
        for side, (f, c, low, high) in zip((x[:, feature] <= cut, x[:, feature] > cut), branches):
            total += side * np.where(x[:, f] <= c, low, high)
    return total


def trained(proposals: DataFrame, precision: float) -> Judge:
    """Fit the trees to half of all proposals and set the threshold on the other half.

    ``right`` tells right proposals from wrong ones; those where it is null take no part. Only counts of equal features reach the
    driver: as many rows at most as the features have combinations. On the other half the share of right
    ones is made to fall with the trees' sum; the threshold lies halfway between the least sum where it reaches
    ``precision`` and the next lower one, as proposals that nothing tells may fall between.
    Where it never does, nothing is accepted.
    """
    rows = proposals.where("right IS NOT NULL").groupBy("features", "fold").agg(F.count_if("right").alias("yes"), F.count_if(~F.col("right")).alias("no")).collect()
    if not rows:
        return Judge(0.0, [], float("inf"))
    x = np.array([r["features"] for r in rows], int)
    fold, yes, no = (np.array([r[c] for r in rows]) for c in ("fold", "yes", "no"))
    first = fold == 0
    if not yes[first].sum() or not yes[~first].sum():
        return Judge(0.0, [], float("inf"))
    start, trees = boosted(x[first], yes[first], no[first])
    total = summed(x[~first], start, trees)
    levels: list[list[float]] = []  # sum, right, all; pooled while a lower sum does better
    for value in np.unique(total)[::-1]:
        at = total == value
        levels.append([value, yes[~first][at].sum(), (yes + no)[~first][at].sum()])
        while len(levels) > 1 and levels[-1][1] * levels[-2][2] >= levels[-2][1] * levels[-1][2]:
            value_, right, all_ = levels.pop()
            levels[-1] = [value_, levels[-1][1] + right, levels[-1][2] + all_]
    good = [value for value, right, all_ in levels if right >= precision * all_]
    if not good:
        return Judge(start, trees, float("inf"))
    least = float(min(good))
    return Judge(start, trees, (least + float(max(total[total < least], default=least - 1e-9))) / 2)


def overlaps(a: Column, b: Column) -> Column:
    """True where two spans share a code point."""
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def kind_of(span: Column) -> Column:
    """The kind that an accepted proposal's format suggests."""
    value = span["value"]
    return F.when(value.rlike(SIGNS["address"]), "email").when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip").when(
        F.length(digits(value)) >= 13, "card").otherwise("phone")


def personal_spans(documents: DataFrame, *, text: str = "text", carried: Sequence[str] = ("doc_id",), precision: float = 0.98) -> DataFrame:
    """The ``carried`` columns, ``base`` and ``spans`` of every row: arrays of (start, place, end, kind) in the text's order.

    ``base`` holds the sure spans, ``spans`` the accepted proposals as well. Positions count code points,
    ends are exclusive, ``place`` is the kind's place in the listed order. Null text counts as empty. Rows are
    treated one by one, so keys may be null or repeat. A carried column must not be named base or spans.
    """
    whole, order = F.coalesce(F.col(text), F.lit("")), list(PATTERNS)
    raw = documents.select(*carried, *(found(whole, p, SIGNS[k]).alias(f"_{k}") for k, p in {**PATTERNS, **GENERATORS}.items()))

    def named(kind: Column | str, span: Column) -> Column:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        return F.struct(span["start"].alias("start"), F.array_position(F.array(*map(F.lit, order)), kind).cast("int").alias("place"), span["end"].alias("end"), kind.alias("kind"))

    def checked(kind: str) -> Column:
        return F.transform(F.filter(f"_{kind}", lambda s: CHECKS[kind](s["value"])), lambda s: named(kind, s))

    def proposed(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(named(kind_of(s), s).alias("span"), features(kind, s).alias("features"), s["value"].rlike(r"[(\[](?i:at)[)\]]").alias("bracketed"), s["before"].rlike(HINTS).alias("announced")))

    sure, proposals = F.concat(*map(checked, order)), F.concat(*map(proposed, GENERATORS))
    rows = stage_table(raw.select(*carried, F.array_sort(sure).alias("base"), proposals.alias("proposals")), "personal-data")
    judged = F.transform("proposals", lambda p: F.struct(p["features"].alias("features"), told(p, F.exists("base", lambda b: overlaps(b, p["span"]))).alias("right"), F.pmod(F.xxhash64(p["span"]), F.lit(FOLDS)).alias("fold")))
    judge = trained(rows.where(F.size("proposals") > 0).select(F.explode(judged).alias("p")).select("p.*"), precision)
    missed = F.filter("proposals", lambda p: ~F.exists("base", lambda b: overlaps(b, p["span"])))
    accepted = F.filter(missed, lambda p: F.coalesce(told(p, F.lit(False)), judge.total(p["features"]) >= judge.threshold))
    added = F.transform(accepted, lambda p: p["span"])
    return rows.select(*carried, "base", F.array_sort(F.array_distinct(F.concat("base", added))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by its first kind in angle brackets."""
    start = F.struct(F.lit(0).alias("done"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["done"] + 1, span["start"] - state["done"])
        put = F.concat(state["out"], between, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        apart = span["start"] >= state["done"]
        return F.struct(F.greatest(state["done"], span["end"]).alias("done"), F.when(apart, put).otherwise(state["out"]).alias("out"))

    rest = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["done"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts of the sure spans by kind, their digest, and all spans."""
    rows = personal_spans(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(count, PATTERNS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
