"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import base64
import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartwheel.llm import bpe, language, neighbours, packing, personal_data, quality, repeats, simhash, syncmers, toxicity

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept int, fp int, part int"


def words(draw, n, alphabet="abcdehilnorst"):
    return " ".join("".join(draw.choice(alphabet) for _ in range(draw.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, empty and odd ones, copies, near copies, shared passages, endless repeats."""
    draw = random.Random(5)
    plain = [words(draw, draw.randint(1, 200)) for _ in range(40)]
    shared = words(draw, 40)
    mixed = [f"{words(draw, 20)} {shared}, {words(draw, 9)}" for _ in range(6)]
    near = [plain[7] + " end", plain[7], plain[3]]
    odd = [None, None, "", " \n\t", "...", "é😀" * 90, "a" * 900, "ab " * 400, "x\x1cy ΑΣ İ", "ΟΔΟΣ ΣΑΣ, οδος Σ", "漢字" * 60, "<|endoftext|> it's 12"]
    return plain + mixed + near + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts as documents, with extra columns whose names operators use themselves, one row twice, null ids."""
    rows = [(i, t, "en", "made-up", 0, "s", 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id here", None, None, None, None, None, None, None)], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_pairs_equal_the_library_and_decode_exactly(documents, texts, empty):
    content = (TOKENIZERS / "byte_bpe_50k.tiktoken").read_bytes()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("test", pat_str=bpe.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(documents, content), content).select("text", "token_ids", "decoded").collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert bpe.encode(empty, content).count() == 0


def test_packing_fills_sequences_without_gaps(documents, texts, empty):
    content = (TOKENIZERS / "word_bpe_49k.json").read_text()
    tokenizer, capacity = Tokenizer.from_str(content), 128
    rows = packing.pack(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), content, capacity=capacity).collect()
    ids, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == len(ids.setdefault(row["doc_id"], []))
        ids[row["doc_id"]] += np.frombuffer(row["token_ids"], "<u4").tolist()
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= 1.1 * sum(map(len, ids.values())) / capacity + 1
    assert packing.pack(empty, content).count() == 0


def test_plan_equals_best_fit_of_single_pieces():
    draw = random.Random(2)
    for _ in range(50):
        counts = {draw.randint(1, 60): draw.randint(1, 20) for _ in range(8)}
        rooms = []
        for length in sorted((n for n, k in counts.items() for _ in range(k)), reverse=True):
            fits = [i for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits, key=rooms.__getitem__)] -= length
            else:
                rooms.append(60 - length)
        used = set()
        for length, count in counts.items():
            steps = packing.best_fit_plan(counts, 60)
            steps = steps[steps[:, 0] == length]
            for rank in range(count):
                _, first, each, sequence, _ = steps[np.searchsorted(steps[:, 1], rank, side="right") - 1]
                used.add(sequence + (rank - first) // each)
        assert len(used) == len(rooms)


def test_near_copies_equal_all_pairs(documents, texts, empty):
    def fingerprint(text):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(tokens[i : i + 3]) for i in range(len(tokens) - 2)] or [" ".join(tokens)] * bool(tokens)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(documents.where("doc_id IS NOT NULL")).collect()}
    assert got == {(i, f"{prints[i]:016x}", least[i]) for i in range(len(texts))}
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_trie_join_finds_all_near_pairs():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**64, 40, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (40, 6)).astype(np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ flips[:, i] ^ flips[:, i - 1] for i in range(6))]))
    got = {tuple(sorted(p)) for i, j in simhash.trie_pairs(values, np.array([0]), np.array([len(values)]), 3) for p in zip(i.tolist(), j.tolist())}
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
    assert got == set(map(tuple, near.tolist()))


def test_repeats_equal_a_search_of_all_windows(documents, texts, empty):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        mark = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                mark[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        want[i] = bytes(c for c, m in zip(raw, mark) if not m), len(raw), sum(mark), len(re.findall(b"\1+", mark))
    rows = repeats.without_repeats(documents.where("doc_id IS NOT NULL")).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert len(rows) == len(texts) + 1
    assert {r[0]: (bytes(r[1]), *r[2:]) for r in rows} == want
    assert repeats.without_repeats(empty).count() == 0


def test_sure_personal_data_equals_plain_patterns(spark, empty):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and max(map(int, value.split("."))) <= 255, "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    # Made-up strings; the card number is a published test number.
    parts = ["a", "b.c", "@", "@x.y", ".", "1", "255", "256", "0", "+", "-", " ", "(", ")", "é😀", "\n", "4111111111111111", "+1 (269) 555-3296", "16.195.23.156"]
    draw = random.Random(4)
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 50)))) for i in range(500)] + [(500, None), (501, "1 " * 9000)]
    for key, base, spans, text in personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"), carried=["doc_id"]).join(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect():
        want = sorted((m.start(), place, m.end(), kind) for place, (kind, p) in enumerate(plain.items(), 1) for m in re.finditer(p, text or "") if passes(kind, m[0]))
        assert [tuple(s) for s in base] == want, text
        assert {tuple(s) for s in base} <= {tuple(s) for s in spans}
    assert personal_data.personal_spans(empty).count() == 0


def test_each_document_is_followed_by_the_next(documents, texts, empty, monkeypatch):
    monkeypatch.setattr(syncmers, "RANGE_BYTES", 4000)
    rows = syncmers.with_next(documents.where("doc_id IS NOT NULL")).select("doc_id", "next_text").collect()
    assert len(rows) == len(texts) + 1
    follows = {tuple(r) for r in rows if r["doc_id"] != 5}  # that one stands there twice
    assert follows == {(i, texts[(i + 1) % len(texts)] or "") for i in range(len(texts)) if i != 5}
    assert syncmers.with_next(empty).count() == 0


def test_neighbours_reach_their_recall_and_skip_unusable_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0]), (None, [1.0] * 16), rows[20]]
    got = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0, k=10).collect()
    assert {r["query_id"] for r in got} == set(range(0, 1500, 20)) and len(got) == 750
    hits = 0
    for query in range(0, 1500, 20):
        exact = vectors @ vectors[query]
        exact[query] = -np.inf
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert np.allclose([s for _, _, s in mine], exact[[v for _, v, _ in mine]], rtol=0, atol=1e-12)
        hits += len({v for _, v, _ in mine} & set(np.argsort(-exact)[:10].tolist()))
    assert hits / 750 >= 0.9
    assert neighbours.nearest(spark.createDataFrame(odd[:4], "vec_id long, embedding array<double>"), F.col("id") % 20 == 0).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: two alphabets as languages, an insult in the toxic ones, shouted signs in the bad ones."""
    draw = random.Random(8)
    rows = []
    for i in range(600):
        text = words(draw, 60, "abcdefgh" if i % 2 else "nopqrstu")
        toxic, good = int(i % 5 == 0), int(i % 3 > 0)
        text = text + " wretched " + words(draw, 5) if toxic else text
        rows.append((i, text if good else re.sub(" ", "!! ", text.upper()), "xx" if i % 2 else "yy", toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, good int").repartition(4).cache()


def test_classifiers_are_right_on_held_out_documents(labelled, documents, empty):
    learn, rest = labelled.where("doc_id < 400"), labelled.where("doc_id >= 400")
    tongues = language.fit(learn)
    assert language.identify(rest, tongues).where("lang = lang_pred").count() >= 196
    rude = toxicity.fit(learn, label="toxic")
    assert toxicity.score(rest, rude).where("toxic = predicted").count() >= 190
    fine = quality.fit(learn, label="good")
    assert quality.score(rest, fine).where("good = predicted").count() >= 190
    for rows in (language.identify(documents, tongues), toxicity.score(documents, rude), quality.score(documents, fine)):
        assert rows.where("score BETWEEN 0 AND 1").count() == documents.count()
    unknown = {r[0] for r in language.identify(documents, tongues).where("lang_pred = 'und'").select("text").collect()}
    assert unknown == {None, "", " \n\t", "..."}
    nothing = toxicity.fit(empty, label="part"), quality.fit(empty, label="part"), language.fit(empty)
    assert toxicity.score(documents, nothing[0]).count() == quality.score(documents, nothing[1]).count() == documents.count()
    assert language.identify(documents, nothing[2]).where("lang_pred = 'und'").count() == documents.count()


def test_pipeline_stages_keep_columns_and_clean_documents(spark, documents, empty, tmp_path):
    rows = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name)
        stage(spark, rows, "").write.parquet(path)
        rows = spark.read.parquet(path)
        assert rows.columns == documents.columns
        assert stage(spark, empty, "").count() == 0
    kept = {r["doc_id"]: r["text"] for r in rows.collect()}
    assert None in kept and 47 not in kept and len(kept) == rows.count()
    assert kept[0] == documents.where("doc_id = 0").first()["text"]
    assert corpus_pipeline.STAGES[-1][1](spark, rows, "").select("doc_id").distinct().count() == len(kept)
