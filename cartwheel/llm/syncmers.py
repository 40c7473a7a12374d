"""Document fingerprints from closed syncmers over characters, with Spark's own functions only.

A stretch of 12 characters is an anchor when, of the eight strings of five characters in it, the one of least
hash stands first or last. That depends on the stretch alone, so a shared passage has the same anchors at the
same distances whatever surrounds it, also in text without spaces. ``anchors`` gives all of them with their
positions; ``sketch`` keeps their least hashes to compare whole documents; ``located`` finds where passages
stand in documents, by anchors that agree in distance.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import read_table

INNER = 5
STRINGS = 8
LENGTH = INNER + STRINGS - 1
#: Characters of a text whose strings are held at once.
PIECE = 1 << 16
#: Hashes in a sketch: the standard error of a likeness is at most 0.05.
KEPT = 128
#: Bytes of text that one task puts in order, in up to ``RANGES`` tasks; ranges of larger tables spill.
RANGE_BYTES = 8 << 20
RANGES = 10_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _anchors_of_piece(piece: Column, start: Column) -> Column:
    """Anchors of at most ``PIECE`` characters and those of the next piece that the last stretches reach into."""
    def anchored(h: Column) -> Column:
        def edge(i: Column) -> Column:
            first, last = F.get(h, i), F.get(h, i + STRINGS - 1)

            def least(x: Column) -> Column:
                return reduce(Column.__and__, (x <= F.get(h, i + j) for j in range(1, STRINGS - 1)))

            return F.when(first <= last, least(first)).otherwise(least(last))

        def anchor(i: Column) -> Column:
            whole = F.xxhash64(F.get(h, i), F.get(h, i + INNER), F.get(h, i + STRINGS - 1))  # these cover the stretch
            return F.struct((start + i).alias("position"), whole.alias("hash"))

        places = F.sequence(F.lit(0), F.greatest(F.size(h) - STRINGS, F.lit(0)))
        return F.when(F.size(h) >= STRINGS, F.transform(F.filter(places, edge), anchor)).otherwise(F.array().cast(ANCHORS))

    strings = F.regexp_extract_all(piece, F.lit(f"(?s)(?=(.{{{INNER}}}))."), F.lit(1))
    return let(F.transform(strings, lambda s: F.hash(s)), anchored)


ANCHORS = "array<struct<position: int, hash: bigint>>"


def anchors(text: Column) -> Column:
    """All anchors of a text as structs (position, hash), by position, counted in code points from 0.

    A text without any, such as one under 12 characters, is one anchor as a whole; an empty or null one has none.
    """
    text = F.coalesce(text, F.lit(""))
    starts = F.sequence(F.lit(0), F.length(text), F.lit(PIECE))
    found = F.flatten(F.transform(starts, lambda s: _anchors_of_piece(F.substring(text, s + 1, F.lit(PIECE + LENGTH - 1)), s)))
    whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(text).alias("hash")))
    return let(found, lambda a: F.when((F.size(a) == 0) & (text != ""), whole).otherwise(a))


def sketch(found: Column) -> Column:
    """The least hashes among a text's anchors, sorted and each once."""
    return F.slice(F.sort_array(F.array_distinct(found["hash"])), 1, KEPT)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors among all of two texts, from their sketches: 1 for equal ones, also for two empty ones."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    common = let(union, lambda u: F.size(F.array_intersect(F.array_intersect(a, b), u)) / F.size(u))
    return F.when(a == b, 1.0).otherwise(common)


def located(passages: DataFrame, documents: DataFrame, *, key: str = "doc_id", text: str = "text", share: float = 0.5) -> DataFrame:
    """Where each passage stands in each document: (passage, document, position, share).

    ``position`` is where the passage's first character falls in the document, below 0 if its beginning is cut off.
    A place counts when at least ``share`` of the passage's anchors stand there at the passage's own distances. An
    edit inside a passage therefore splits it into two places. Both tables have the columns ``key`` and ``text``;
    rows that share a key are taken as one text, and rows with a null key are found under null. A passage without
    anchors of its own, under 12 characters say, is found only where it is the whole document.
    """
    def spread(rows: DataFrame, name: str) -> DataFrame:
        found = anchors(F.col(text))
        return rows.select(F.col(key).alias(name), F.size(found).alias("total"), F.explode(found).alias("a")).select(name, "total", "a.*")

    left, right = spread(passages, "passage"), spread(documents, "document").drop("total").withColumnRenamed("position", "at")
    places = left.join(right, "hash").groupBy("passage", "document", (F.col("at") - F.col("position")).alias("position"))
    met = places.agg((F.countDistinct("at") / F.max("total")).alias("share"))
    return met.where(F.col("share") >= share)


def with_next(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, text, sketch) with ``next_text`` and ``next_sketch`` of the next larger id; the first follows the last.

    Documents of equal id go by their text; a null id is the least. Ranges of ids are windows of their own, as many
    as the texts' size asks for, and the first document of each range is lent to the range before it.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("order"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(RANGES, 1 + size // RANGE_BYTES)
    cuts = rows.agg(F.percentile_approx("order", [i / parts for i in range(1, parts)], 10_000)).first()[0] if parts > 1 else []
    ranges = F.array(*(F.lit(c) for c in sorted(set(cuts or [])))).cast("array<long>")
    placed = rows.withColumn("range", F.size(F.filter(ranges, lambda c: c < F.col("order"))))
    firsts = sorted(placed.groupBy("range").agg(F.min("order")).collect())
    lent = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    table = documents.sparkSession.createDataFrame(lent, "order long, before int")  # a row for each range
    guests = placed.join(F.broadcast(table), "order").select("doc_id", "text", "order", F.col("before").alias("range"), F.lit(1).alias("guest"))
    together = placed.withColumn("guest", F.lit(0)).unionByName(guests).withColumn("sketch", sketch(anchors(F.col("text"))))
    after = Window.partitionBy("range").orderBy("guest", "order", "text")
    following = (F.lead(c).over(after).alias(f"next_{c}") for c in ("text", "sketch"))
    return together.repartition(parts, "range").select("doc_id", "text", "sketch", "guest", *following).where("guest = 0").drop("guest")


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How alike every document's fingerprint is to that of an edited copy and to that of the next document.

    The edited copy ends, for its last quarter, with the beginning of the next document.
    """
    rows = with_next(read_table(spark, folder, "documents")).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = rows.select("doc_id", "n_chars", "sketch", "next_sketch", edited.alias("edited"))
    rows = rows.withColumn("edited_sketch", sketch(anchors(F.col("edited"))))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.array_join(F.col("sketch").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("edited_sketch").cast("array<string>"), " ").alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
