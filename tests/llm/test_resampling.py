"""Importance resampling, radix ranks and text fingerprints against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import importance, radix_sort, text_sketch

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts():
    """Invented words, with NULL, empty, wordless and repeated texts and a word of 300 letters."""
    rng = random.Random(2)
    vocabulary = ["Oslo", "wind", "àÉ", "x1", "汉字", "tide", "reef", "q" * 300, "K9", "sun"]
    made = [" - ".join(rng.choices(vocabulary[i % 3:], k=rng.randint(1, 60))) for i in range(150)]
    return [*enumerate(made), (200, None), (201, ""), (202, "?! \n"), (203, made[9]), (9, made[9]), (None, made[4])]


def test_scores_and_ranks_match_plain_python(spark, texts):
    target = ["reef tide sun", "Sun sun K9", None]
    docs = spark.createDataFrame([(*r, 1, "x") for r in texts], "doc_id long, text string, score int, rank string")
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    bucket = lambda run: zlib.crc32(run.encode()) % 10_000
    s = Counter(bucket(r) for _, t in texts for r in runs(t)[1])
    t = Counter(bucket(r) for x in target for r in runs(x)[1])
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    expected = []
    for doc_id, text in texts:
        words, own = runs(text)
        weight = sum(gain(bucket(r)) for r in own)
        key = f"42:{doc_id}" if doc_id is not None else "42"
        h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([doc_id, len(own), weight, weight + noise, None, words])
    able = sorted((r for r in expected if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[:len(able) * 30 // 100]):
        row[4] = rank + 1
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(str(tuple(r[:5])) for r in expected)
    assert importance.resample(docs.limit(0), docs).count() == 0


def test_checksums_of_joined_words():
    words = [b"a", b"sea", b"", b"x" * 63, b"y" * 64, b"z" * 5000]
    crc = np.array([zlib.crc32(w) for w in words], np.uint32)
    joined = importance.joined(crc[:-1], crc[1:], np.array([len(w) for w in words[1:]]))
    assert joined.tolist() == [zlib.crc32(a + b" " + b) for a, b in zip(words, words[1:])]


@pytest.mark.parametrize("span", [5, 10**7, 2**63 - 1])
def test_radix_positions_match_a_plain_sort(spark, span):
    rng = random.Random(span)
    rows = [(rng.randint(-span, span), rng.choice([None, rng.randint(-9, 9)])) for _ in range(700)]
    found = radix_sort.sorted_positions(spark.createDataFrame(rows, "a long, b long"), ["b", "a"], block_rows=64)
    placed = [(r["b"], r["a"]) for r in found.orderBy("position").collect()]
    assert placed == sorted(((b, a) for a, b in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert sorted(r["position"] for r in found.collect()) == list(range(700))


def test_fingerprints_estimate_what_is_contained():
    rng = random.Random(7)
    book = [f"w{rng.randrange(10**6)}" for _ in range(40_000)]
    text = lambda words: " ".join(words).encode()
    passage, other = text(book[5000:7000]), text([f"v{i}" for i in range(3000)])
    whole = text_sketch.sketch(text(book))
    assert len(whole) / 8 == pytest.approx(40_000 / 8, rel=0.1)
    assert text_sketch.overlap(text_sketch.sketch(passage), whole) == 1
    assert text_sketch.overlap(text_sketch.sketch(passage + b" " + other), whole) == pytest.approx(0.4, abs=0.08)
    assert text_sketch.overlap(text_sketch.sketch(other), whole) == 0
    parts = [text_sketch.sketch(text(book[i:i + 1004])) for i in range(0, 40_000, 1000)]
    assert text_sketch.union(parts) == whole and text_sketch.union([]) == b""


def test_fingerprints_of_odd_texts(spark, texts):
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    made = text_sketch.sketches(F.col("text"))
    found = [(r["text"], bytes(r["s"]), r["same"]) for r in rows.select("text", made.alias("s")).select(
        "*", text_sketch.containment(F.col("s"), F.col("s")).alias("same")).collect()]
    assert all((s == b"") == (not (t or "").split()) and same == 1 for t, s, same in found)
    assert text_sketch.overlap(b"", found[0][1]) == text_sketch.overlap(None, found[0][1]) == 0
    assert text_sketch.sketch(b"Two words") == text_sketch.sketch(b" two\nWORDS ")
