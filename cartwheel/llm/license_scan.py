"""Finds licence notices in text, with Spark's own functions only.

Every notice has key phrases that must stand in the text. A positional index lists each notice under the word of its
first phrase that fewest documents hold. Of a document, only those rare words are looked up: each tells where the
notice would have to start, and there its key phrases are compared word by word. No place of a phrase is missed,
since none lacks the phrase's rarest word.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table
from cartwheel.llm.syncmers import let

#: A word: letters and digits of ASCII, and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice in lower case; each of its key ``phrases`` is a part of ``text`` that a document must hold."""

    label: str
    text: str
    phrases: tuple[str, ...]

    def places(self) -> list[tuple[int, list[str]]]:
        """Each key phrase's words and the place of its first word in the text."""
        words, found = self.text.split(), []
        for phrase in (p.split() for p in self.phrases):
            found.append((next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase), phrase))
        return found


#: Short phrases that name a licence or reserve rights, wherever they stand.
PHRASES = (
    Notice("cc-by", "licensed under cc by", ("cc by",)),
    Notice("gpl", "licensed under the gnu general public license", ("general public license",)),
    Notice("reserved", "all rights reserved", ("all rights reserved",)),
)
#: The standard notices of common licences.
NOTICES = (
    Notice("agpl", "licensed under the gnu affero general public license", ("affero general public license",)),
    Notice("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Notice("boost", "distributed under the boost software license version 1 0", ("boost software license",)),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms", "with or without modification", "following conditions are met"),
    ),
    Notice("cc-by-nc", "licensed under cc by nc", ("cc by nc",)),
    Notice("cc-by-nd", "licensed under cc by nd", ("cc by nd",)),
    Notice("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Notice("cc0", "dedicated to the public domain under cc0 1 0 universal", ("cc0 1 0",)),
    Notice("epl", "made available under the terms of the eclipse public license", ("eclipse public license",)),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ("permission to use copy modify and or distribute this software", "with or without fee"),
    ),
    Notice("lgpl", "licensed under the gnu lesser general public license", ("lesser general public license",)),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        ("permission is hereby granted free of charge", "obtaining a copy of this software"),
    ),
    Notice("mit", "licensed under the mit license", ("mit license",)),
    Notice("mpl", "subject to the terms of the mozilla public license", ("mozilla public license",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)


def words_of(text: Column) -> Column:
    """The words of a text, A to Z in lower case."""
    # The Kelvin sign alone would turn into an ASCII letter; any other letter beyond ASCII keeps it from that.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ķ")))
    return F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))


def word_weights(documents: DataFrame, notices: tuple[Notice, ...], text: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all documents, of every word that the notices use."""
    known = sorted({word for notice in notices for word in notice.text.split()})
    held = F.array_distinct(F.filter(words_of(F.col(text)), lambda w: w.isin(known)))
    counts = documents.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}  # a row for each word of the notices, and one for all documents
    total = found.get("", 0)
    return {word: log((total + 1) / (found.get(word, 0) + 0.5)) for word in known}


def scan(documents: DataFrame, *, text: str = "text", notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """Add ``n_words`` and the ``licenses`` found to every row: label, ``word`` and ``score`` of each place, by place.

    ``word`` is the number (from 0) of the word that the notice's first key phrase starts with. ``score`` is the share of
    the notice's words, weighted by their rarity, that stand where the notice has them. A null text
    counts as empty: no words, no licences. Columns of these names in the input are replaced.
    """
    weights = word_weights(documents, notices, text)

    def posting(notice: Notice) -> Column:
        phrases, words = notice.places(), notice.text.split()
        first, phrase = phrases[0]
        rare = max(range(len(phrase)), key=lambda i: (weights[phrase[i]], -i))
        total = sum(weights[w] for w in words)
        return F.struct(
            F.lit(notice.label).alias("label"),
            F.lit(phrase[rare]).alias("rare"),
            F.lit(first + rare).alias("at"),
            F.lit(first).alias("first"),
            F.array(*(F.struct(F.lit(i).alias("at"), F.array(*map(F.lit, p)).alias("words")) for i, p in phrases)).alias("phrases"),
            F.array(*(F.struct(F.lit(w).alias("word"), F.lit(weights[w] / total).alias("weight")) for w in words)).alias("words"),
        )

    index = F.array(*map(posting, notices))
    rare = sorted({p[max(range(len(p)), key=lambda i: (weights[p[i]], -i))] for _, p in (n.places()[0] for n in notices)})

    def licenses(words: Column) -> Column:
        numbered = F.transform(words, lambda w, i: F.when(w.isin(rare), F.struct(w.alias("word"), i.alias("at"))))

        def starts(hit: Column) -> Column:
            listed = F.filter(index, lambda p: p["rare"] == hit["word"])
            return F.transform(listed, lambda p: F.struct(p.alias("notice"), (hit["at"] - p["at"]).alias("start")))

        def stands(place: Column) -> Column:
            def same(phrase: Column) -> Column:
                start = place["start"] + phrase["at"]
                return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(phrase["words"])) == phrase["words"])

            return F.forall(place["notice"]["phrases"], same)

        def described(place: Column) -> Column:
            def weight(word: Column, i: Column) -> Column:
                return F.when(F.get(words, place["start"] + i) == word["word"], word["weight"]).otherwise(0.0)

            score = F.aggregate(F.transform(place["notice"]["words"], weight), F.lit(0.0), lambda a, b: a + b)
            return F.struct(
                (place["start"] + place["notice"]["first"]).cast("long").alias("word"),
                place["notice"]["label"].alias("label"),
                F.least(score, F.lit(1.0)).alias("score"),
            )

        places = F.flatten(F.transform(F.array_compact(numbered), starts))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.array_sort(F.transform(F.filter(places, stands), described)).alias("licenses"))

    kept = documents.drop("n_words", "licenses")
    found = kept.select("*", let(words_of(F.col(text)), licenses).alias("found_licenses"))
    return found.select(*(F.col(f"`{c}`") for c in kept.columns), "found_licenses.n_words", "found_licenses.licenses")


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where its licence phrases stand.

    ``n_base``, ``first_word`` and ``last_word`` count and place the short phrases alone; ``labels`` also holds the notices found.
    ``score`` is that of the notice found most completely, 0 without any.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    base = F.filter("licenses", lambda x: x["label"].isin([p.label for p in PHRASES]))
    rows = scan(documents).select("doc_id", "n_words", "licenses", base.alias("base"))

    def labels(of: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{of}.label"))), ",")

    return rows.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("licenses").alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )
