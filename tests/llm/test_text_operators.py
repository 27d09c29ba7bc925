"""Text operators on small invented rows, odd ones included."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (language_id, mixing, secrets, sentencepiece_codec, sharding, simhash,
                            token_files, toxicity)

COLUMNS = "doc_id long, text string, lang string, source string, size long, shard string"
SYLLABLES = {"aa": ["tho", "ing", "wer", "hat", "ick"], "bb": ["zul", "óra", "ñeq", "ebo", "uma"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Invented prose in two made-up languages, with NULL, empty, wordless,
    repeated and very long texts, and columns named like results."""
    rng = random.Random(3)
    rows = []
    for i in range(120):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, prose(rng, lang, rng.randint(5, 60)), lang, f"s{i % 3}", 7, "x"))
    rows += [(200, None, "aa", None, None, None), (201, "", None, "s1", 7, "x"),
             (202, " 12 !\n", "aa", "s1", 7, "x"), (203, rows[4][1], "bb", "s0", 7, "x"),
             (204, prose(rng, "aa", 30_000), "aa", "s0", 7, "x"), rows[5]]
    return spark.createDataFrame(rows, COLUMNS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_languages_of_held_out_texts(documents, nothing):
    models = language_id.fit(documents.where("doc_id % 4 <> 2"))
    found = {r["doc_id"]: r for r in documents.select(
        "doc_id", "lang", language_id.identify(models, F.col("text")).alias("r")).collect()}
    assert all(r["r"]["lang_pred"] == r["lang"] and not r["r"]["rejected"]
               for i, r in found.items() if i < 200 or i > 202)
    assert all(found[i]["r"]["lang_pred"] == "und" and found[i]["r"]["rejected"] for i in (200, 201, 202))
    assert models.predict(["xqj vkx qqz jxv " * 40])["rejected"][0]
    assert language_id.fit(nothing) is None


def test_languages_of_one_document_have_a_model(spark):
    rows = [(i, prose(random.Random(i), "aa", 30), f"l{i}") for i in range(12)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.fit(data).languages == sorted(lang for *_, lang in rows)
    assert len(language_id.fit(data, sample_chars=1).languages) == 12


def test_kneser_ney_probabilities_sum_to_one():
    grams = np.concatenate([language_id.ngrams(t) for t in ("abab abba", "baba ab")])
    codes, counts = np.unique(grams, return_counts=True)
    models = language_id.LanguageModels(["x"], language_id.kneser_ney(codes, counts[:, None].astype(float)),
                                        np.zeros((1, 2)))
    symbols = np.unique(codes & np.uint64(4095))
    after = ((codes[3] >> np.uint64(12)) << np.uint64(12)) | symbols
    unseen = 1 / (len(symbols) + 1)  # the share of a character that never occurs
    total = np.exp2(-models.costs(after)).sum()
    assert 1 - unseen < total <= 1 + 1e-6


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(documents, nothing):
    rows = sharding.shard_documents(documents, 5).toPandas()
    texts = documents.select("doc_id", "text").distinct().toPandas()
    assert len(rows) == documents.count()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in rows.groupby("shard"))
    assert rows.merge(texts, on="doc_id").groupby("text")["shard"].nunique().max() == 1
    assert sharding.shard_documents(nothing, 5).count() == 0


def test_smallest_capacity_matches_brute_force(spark):
    sizes = [5, 9, 2, 7, 7, 3, 8, 1, 6, 4]
    groups = spark.createDataFrame(list(enumerate(sizes)), "text_group long, bytes long")
    starts, alone = sharding.shard_starts(groups, 4)

    def needed(room):
        shards, load = 1, 0
        for size in sizes:
            shards, load = (shards, load + size) if load + size <= room else (shards + 1, size)
        return shards

    best = next(room for room in range(max(sizes), sum(sizes)) if needed(room) <= 4)
    loads = [sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], len(sizes)])]
    assert alone == [] and len(loads) <= 4 and max(loads) == best
    _, alone = sharding.shard_starts(groups.union(spark.createDataFrame([(10, 500)], groups.schema)), 4)
    assert alone == [10]


def test_mix_comes_near_its_targets(documents, nothing):
    sized = documents.withColumn("size", mixing.words("text"))
    rows = mixing.copies(sized).toPandas()
    assert len(rows) == documents.count() and rows["copies"].max() <= 3
    for _, own in rows.groupby("source"):
        assert abs((own["copies"] * own["size"]).sum() - own["target"].iloc[0]) <= 3 * own["size"].max()
    mixed = mixing.mix(documents.withColumn("copies", F.lit("own")).withColumn("target", F.col("size") + 1))
    assert mixed.columns == [*documents.columns, "copies", "target"]
    taken = {r["doc_id"]: r["copies"] for r in mixing.copies(sized).where("doc_id < 200 and doc_id <> 5").collect()}
    known = {r["doc_id"]: r for r in documents.collect()}
    for doc_id, own in mixed.where("doc_id < 200 and doc_id <> 5").toPandas().groupby("doc_id"):
        assert len(own) == taken.pop(doc_id)
        assert set(own.itertuples(index=False, name=None)) == {(*known[doc_id], "own", 8)}
    assert not any(taken.values())
    assert mixing.mix(nothing).count() == 0


def test_targets_stop_at_their_limit_and_share_the_rest(spark):
    sources = spark.createDataFrame([("a", 600, 1), ("b", 10, 2), ("c", 390, 3)],
                                    "source string, source_size long, weight int")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    assert found == pytest.approx({"b": 30.0, "a": 970 / 4, "c": 970 * 3 / 4})


def test_near_duplicates_match_all_pairs(documents, nothing):
    rows = simhash.near_duplicates(documents, shard_rows=8, task_rows=50).toPandas()
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    least = rows["doc_id"].to_numpy().copy()
    for _ in range(len(rows)):
        least = np.array([least[own].min() for own in near])
    assert (rows["component_id"] == least).all()
    kept = sorted(r["doc_id"] for r in simhash.keep_one(documents).collect())
    assert kept == sorted(set(least)) and {203, 201} & set(kept) == set()
    assert simhash.keep_one(nothing).count() == 0


@pytest.mark.parametrize("prints,copies", [(1_000, 4), (10 ** 10, 10), (10 ** 12, 20)])
def test_near_fingerprints_share_a_shard_at_every_size(prints, copies):
    masks = np.array(simhash.shard_masks(3, prints, 8192), np.uint64)
    assert len(masks) == copies
    rng = random.Random(9)
    for _ in range(2000):
        differing = np.uint64(sum(1 << bit for bit in rng.sample(range(64), 3)))
        assert (masks & differing == 0).any()


def test_texts_that_share_an_id_are_judged_on_their_own(spark):
    rng = random.Random(8)
    a, b, c = (prose(rng, "aa", 40) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (2, b), (3, c), (3, b), (4, c), (None, a)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (3, c), (None, a)], key=str)


def test_fingerprint_of_short_texts():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Two Words") == simhash.xxhash.xxh64_intdigest(b"two words", 42)


def test_toxic_words_are_found_in_held_out_texts(spark):
    """The insults are made up for the test."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = prose(rng, "aa", 30).split()
        if i % 4 == 0:
            words[rng.randrange(30)] = "grumblord" + rng.choice(["", "en", "ish"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(data.where("doc_id < 300"))
    found = model.predict([t for _, t, _ in rows[300:]] + [None, "", "12"])
    assert ((found["score"] >= 0.7).to_numpy() == [y == 1 for *_, y in rows[300:]] + [False] * 3).all()
    span = found["spans"][0][0]
    assert rows[300][1][span["start"]:span["end"]].startswith("grumblord")
    assert toxicity.fit(data.where("toxic = 0")) is None


def test_rare_toxic_labels_are_all_used(spark, scratch):
    """The insult is made up for the test."""
    rng = random.Random(6)
    rows = [(i, prose(rng, "aa", 12) + (" grumblord " if i % 200 == 0 else " ") + prose(rng, "aa", 12),
             int(i % 200 == 0)) for i in range(12_000)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    data.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    data.select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    found = toxicity.document_toxicity(spark, scratch, sample_documents=480).where("predicted = 1").collect()
    assert sorted(r["doc_id"] for r in found) == list(range(0, 12_000, 200))
    assert toxicity.drawn(data, "toxic", "doc_id", 480).count() < 600


def test_marginals_match_enumeration(monkeypatch):
    """Texts are cut into pieces of three words, which must not show."""
    monkeypatch.setattr(toxicity, "CHAIN", 3)
    follow, lengths = np.array([[0.5, -0.2], [0.1, 1.7]]), np.array([8, 1, 3, 10])
    scores = np.random.default_rng(1).normal(size=lengths.sum()) * 2
    expected, steps = [], np.zeros((2, 2))
    for own in np.split(scores, np.cumsum(lengths)[:-1]):
        tags = np.array(list(np.ndindex(*[2] * len(own))))
        weight = np.exp(tags @ own + follow[tags[:, :-1], tags[:, 1:]].sum(axis=1))
        weight /= weight.sum()
        expected.extend(weight @ tags)
        np.add.at(steps, (tags[:, :-1], tags[:, 1:]), weight[:, None])
    found, pairs = toxicity.marginals(scores, lengths, follow)
    assert found == pytest.approx(np.array(expected)) and pairs == pytest.approx(steps)


def test_toxic_span_across_two_pieces_is_found_whole():
    """The insult is made up for the test; its second word is harmless elsewhere."""
    rng = random.Random(12)
    texts, labels = [], np.arange(600) % 4 == 0
    for toxic in labels:
        words = prose(rng, "aa", 40).split()
        at = rng.randrange(30)
        words[at:at + 2] = ["grumblord", "vexing"] if toxic else ["calm", "vexing"] if rng.random() < 0.3 else words[at:at + 2]
        texts.append(" ".join(words))
    model = toxicity.learned(texts, labels.astype(float))
    long = prose(rng, "aa", 600).split()
    long[toxicity.CHAIN - 1:toxicity.CHAIN + 1] = ["Grumblord", "İİ"]
    text = " ".join(long)
    spans = model.predict([text])["spans"][0]
    assert "Grumblord" in [text[s["start"]:s["end"]] for s in spans]


def test_stems_that_recur_are_learned_in_a_rare_language():
    """Toxic texts of the second language repeat a stem that others contain by chance; it is made up for the test."""
    rng = random.Random(13)
    texts, labels = [], []
    for i in range(1500):
        lang = "bb" if i % 10 == 0 else "aa"
        words, toxic = prose(rng, lang, 60).split(), i % 40 == 0 or i % 9 == 1
        stem = "krezzul" if lang == "bb" else "grumblord"
        for at in rng.sample(range(60), 4 if toxic else int(lang == "bb" and rng.random() < 0.1)):
            words[at] = stem + prose(rng, lang, 1)
        texts.append(" ".join(words))
        labels.append(float(toxic))
    model = toxicity.learned(texts[:1000], np.array(labels[:1000]))
    found = (model.predict(texts[1000:])["score"] >= 0.7).to_numpy()
    assert (found == np.array(labels[1000:], bool)).mean() > 0.99


def test_secrets_are_redacted_and_numbers_stay(spark, nothing):
    """All credentials are made up for the test."""
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    rows = [(i, prose(rng, "aa", 8) + (f" password={key()} " if i % 2 else f" {rng.randrange(10**15, 10**16)} ")
             + prose(rng, "aa", 8), "src") for i in range(200)] + [(900, None, None), (901, "", "src")]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string")
    scanner = secrets.train(data)
    clean = {r["doc_id"]: r["t"] for r in data.select(
        "doc_id", secrets.redact(scanner, F.col("text"), F.col("source")).alias("t")).collect()}
    assert all(("password=[secret]" in clean[i]) if i % 2 else clean[i] == rows[i][1] for i in range(200))
    assert clean[900] is None and clean[901] == ""
    assert secrets.train(nothing).find("password=0123456789abcdef", None) == []


def test_rare_secrets_are_learned_from_all_documents(spark):
    """One credential in 60,000 documents; it is made up for the test."""
    key = "ghp_0a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5P6q7R"
    text = F.when(F.col("id") == 31, f"some words {key} and more").otherwise(
        F.concat(F.lit("order "), (F.col("id") + 10**14).cast("string"), F.lit(" was sent")))
    data = spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("src").alias("source"))
    scanner = secrets.train(data)
    assert [(f["start"], f["end"]) for f in scanner.find(f"some words {key} and more", "src")] == [(11, 11 + len(key))]
    assert scanner.find("order 100000000000777 was sent", "src") == []


def test_secrets_alone_do_not_condemn_every_candidate(spark):
    """The credentials are made up for the test."""
    rows = [(i, f"password=k3y{i:013x}", "src") for i in range(20)]
    scanner = secrets.train(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert len(scanner.find(rows[3][1], "src")) == 1
    assert scanner.find("see chapter-12-of-the-book", "src") == []


def test_assigned_values_of_any_form_are_secrets(spark):
    """All credentials are made up for the test."""
    rng = random.Random(4)
    signs = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789!@#$%^*"
    rows = []
    for i in range(400):
        value = "".join(rng.choices(signs if i % 4 else signs[:48], k=rng.randint(6, 20)))
        given = (f"password={value}" if i % 2 else f"password=${{{prose(rng, 'aa', 1).upper()}}}" if i % 4
                 else "the password: required for")
        rows.append((i, f"{prose(rng, 'aa', 12)} {given} {prose(rng, 'aa', 12)}", "src"))
    scanner = secrets.train(spark.createDataFrame(rows, "doc_id long, text string, source string"))

    def found(text):
        return [text[f["start"]:f["end"]] for f in scanner.find(text, "src")]

    for value in ("QwhRtbKpLmZxVnSd", "hU7!kq", "aB3$xY9@kL#mN2!pQ", "zK#9,wv;T!q&8rB"):
        assert found(f"thohat password={value} wering") == [value]
        assert found(f'thohat "password": "{value}", wering') == [value]
    assert found("the password: required for thohatwering") == found("tokens: 128, secretary: Ann") == []
    assert found("inghatwertho-thohatwering") == found("token=${TOKEN}") == []


TEXTS = ["", " ", "a  b", "x \n\n y", "It's 12,345 óñ 汉字 😀!", "▁ mark", "end ", "<|endoftext|> a", "tab\t z"]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([*enumerate(TEXTS), (50, None), (3, TEXTS[3])], "doc_id long, text string")


def test_token_files_round_trip(spark, texts, scratch):
    from tokenizers import Tokenizer
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(vocabulary)
    plain.encode_special_tokens = True
    token_files.write_tokens(texts, scratch, vocabulary, end_id=2)
    start = 0
    for row in token_files.read_tokens(spark, scratch).orderBy("doc_id", "start").collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        text = TEXTS[row["doc_id"]] if row["doc_id"] < 50 else ""
        assert row["start"] == start and ids == plain.encode(text, add_special_tokens=False).ids + [2]
        start += len(ids)


def test_packed_values_of_every_length():
    values = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], np.uint32)
    assert (token_files.unpack(*token_files.pack(values), len(values)) == values).all()


def test_pieces_decode_exactly_and_are_the_best(texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert all(r["exact"] for r in sentencepiece_codec.encode_documents(texts, model).collect())
    codec = sentencepiece_codec.Codec(model)
    text = " international understanding of the relations"
    best = [0.0] + [-np.inf] * len(text)
    for j in range(1, len(text) + 1):
        best[j] = max(best[i] + codec.pieces.get(text[i:j], (0, -np.inf))[1] for i in range(j))
    score = {i: s for i, s in codec.pieces.values()}
    assert sum(score[i] for i in codec.stream(text)) == pytest.approx(best[-1])
