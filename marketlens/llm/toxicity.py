"""Toxic passages by a linear-chain conditional random field.

Each word is tagged toxic or not. A word's own score comes from hashed features
(the word, its beginnings and endings); two weights say how likely a tag
follows the other. Forward-backward gives each word's probability, from which
follow the offending spans and a score for the whole document.

Documents are labelled as a whole, so words get their training labels first:
in a toxic document those words are toxic whose form or beginning occurs almost
only in toxic documents, more often than chance explains.
"""

from __future__ import annotations

import dataclasses
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read, shared, slices

WORD = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 18
CHAIN = 256  # words; longer texts are tagged in linked pieces of this length
RESULT = "score double, toxic_words long, spans array<struct<start: int, end: int>>"


def features(word: str) -> list[int]:
    """Hashed features of a lower-case word."""
    forms = ["=" + word, *("^" + word[:k] for k in (3, 4, 5, 6)), *("$" + word[-k:] for k in (3, 4))]
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) % FEATURES for f in forms]


def carried(up: np.ndarray, starts: np.ndarray, pieces: np.ndarray, order: np.ndarray, step: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """What long texts tell each of their pieces: the chance of both tags just before
    it, and how well both tags at its end suit all later words.

    ``order`` is a piece's place in its text. A piece turns what stands before it
    into what stands behind it by one 2x2 matrix, so that only these are followed
    from piece to piece.
    """
    before, after = np.full((2, len(pieces), 2), 0.5)
    several = np.flatnonzero((order > 0) | np.r_[order[1:] > 0, False])
    if not len(several):
        return before, after
    turn = np.zeros((len(pieces), 2, 2))
    turn[several] = np.where((order[several] == 0)[:, None, None], 1.0, step)  # nothing stands before a first word
    turn[several, :, 1] *= up[starts[several]][:, None]
    for t in range(1, CHAIN):
        on = several[pieces[several] > t]
        turned = (turn[on].reshape(-1, 2) @ step).reshape(-1, 2, 2)
        turned[:, :, 1] *= up[starts[on] + t][:, None]
        if t % 8 == 0:  # a word changes the values by up to e^30
            turned /= turned.max(axis=(1, 2), keepdims=True)
        turn[on] = turned
    turn[several] /= turn[several].max(axis=(1, 2), keepdims=True)
    by_order = [several[order[several] == k] for k in range(1, order.max() + 1)]
    for at in by_order:
        behind = np.einsum("ni,nij->nj", before[at - 1], turn[at - 1])
        before[at] = behind / behind.sum(axis=1, keepdims=True)
    for at in reversed(by_order):
        ahead = np.einsum("nij,nj->ni", turn[at], after[at])
        after[at - 1] = ahead / ahead.sum(axis=1, keepdims=True)
    return before, after


def marginals(scores: np.ndarray, lengths: np.ndarray, follow: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Probability of tag 1 for each word, and the expected number of steps
    between each pair of tags.

    ``scores``: log-odds of tag 1 of all words, text after text; ``lengths``:
    words per text (none 0); ``follow``: 2x2 log weights from tag to tag. All
    texts advance together, one word at a time, long ones in pieces that hear
    from each other through :func:`carried`.
    """
    count = -(-lengths // CHAIN)
    pieces = np.full(count.sum(), CHAIN)
    pieces[np.cumsum(count) - 1] = lengths - (count - 1) * CHAIN
    starts = np.cumsum(pieces) - pieces
    order = np.arange(len(pieces)) - np.repeat(np.cumsum(count) - count, count)
    step, up = np.exp(follow), np.exp(np.clip(scores, -30, 30))
    before, after = carried(up, starts, pieces, order, step)
    by = np.argsort(-pieces, kind="stable")
    starts, pieces, first = starts[by], pieces[by], order[by] == 0
    prior, later = before[by, 1], after[by, 1]
    ahead = np.empty(len(scores))  # probability of tag 1 given the words so far
    back = np.empty(len(scores))   # share of tag 1 in what the later words say
    entered = prior.copy()
    active = np.searchsorted(-pieces, -np.arange(pieces[0] if len(pieces) else 0), "left")
    for t, n in enumerate(active):
        at, prior = starts[:n] + t, prior[:n]
        one = up[at] * (prior * step[1, 1] + (1 - prior) * step[0, 1])
        zero = prior * step[1, 0] + (1 - prior) * step[0, 0]
        if t == 0:
            one, zero = np.where(first, up[at], one), np.where(first, 1.0, zero)
        prior = one / (one + zero)
        ahead[at] = prior
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, -1, -1):
        at = starts[:active[t]] + t
        back[at] = later[:len(at)]
        one, zero = later[:len(at)] * up[at], 1 - later[:len(at)]
        tag = ahead[at - 1] if t else entered
        joint = np.stack([[(1 - tag) * step[0, 0] * zero, (1 - tag) * step[0, 1] * one],
                          [tag * step[1, 0] * zero, tag * step[1, 1] * one]])
        pairs += (joint / joint.sum(axis=(0, 1)) * (1 if t else ~first)).sum(axis=2)
        to_one, to_zero = step[1, 0] * zero + step[1, 1] * one, step[0, 0] * zero + step[0, 1] * one
        later[:len(at)] = to_one / (to_one + to_zero)
    one = ahead * back
    return one / (one + (1 - ahead) * (1 - back)), pairs


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case. They stand where WORD finds them in ``text``."""
    low = (text or "").lower()
    # Lower case can add characters, as for the dotted capital I, and split a word.
    return WORD.findall(low) if len(low) == len(text or "") else [w.lower() for w in WORD.findall(text)]


@dataclasses.dataclass
class ToxicityModel:
    weights: np.ndarray          # of the hashed features, the last one for every word
    follow: np.ndarray           # 2x2, from tag to tag
    calibration: np.ndarray      # bias, weights of the two kinds of evidence

    def word_scores(self, words: list[str]) -> np.ndarray:
        flat = np.array([features(w) for w in words], np.int64).reshape(len(words), -1)
        return self.weights[flat].sum(axis=1) + self.weights[-1]

    def evidence(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per text the logarithms of the summed log-odds and of the number of its
        toxic words, and the positions of these words. ``scores`` are those of all
        words, text after text; ``lengths`` counts the words of each text."""
        p, _ = marginals(scores, lengths[lengths > 0], self.follow)
        ends = np.cumsum(lengths)
        toxic = [np.flatnonzero(p[e - n:e] >= 0.5) for n, e in zip(lengths, ends)]
        strength = [np.maximum(scores[e - n:e][own], 0).sum() for n, e, own in zip(lengths, ends, toxic)]
        return np.log1p(np.column_stack([strength, [len(t) for t in toxic]])), toxic

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        words = [words_of(t) for t in texts]
        codes, distinct = pd.factorize(np.array([w for own in words for w in own], object))
        evidence, toxic = self.evidence(self.word_scores(list(distinct))[codes], np.array([len(w) for w in words]))
        z = self.calibration[0] + evidence @ self.calibration[1:]
        spans = []
        for text, at in zip(texts, toxic):
            found = [m.span() for m in WORD.finditer(text)] if len(at) else []
            spans.append([{"start": found[i][0], "end": found[i][1]} for i in at])
        return pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(z, -30, 30))),
                             "toxic_words": [len(t) for t in toxic], "spans": spans})


def telling_words(codes: np.ndarray, lengths: np.ndarray, distinct: np.ndarray, toxic: np.ndarray,
                  most: int = 4) -> np.ndarray:
    """Which of the ``distinct`` words mark toxic documents, by themselves or by their
    beginning. ``codes`` are the places of all words in ``distinct``.

    Of all uses of such a form, a share above 0.7 is in toxic documents, and so
    many that the chance of it, given the share of toxic documents, is below
    one in a hundred over all forms. Up to ``most`` uses in a document count:
    what harmless words share by chance turns up once, an insult's stem again
    and again. Near copies of a document would repeat all its words, so of
    documents with the same lowest word hash one counts.
    """
    number = {"": 0}  # stands for the beginnings that a short word lacks
    forms = np.array([[number.setdefault(f, len(number)) for f in
                       ("=" + w, *("^" + w[:k] if len(w) > k else "" for k in (4, 5, 6, 7)))] for w in distinct])
    hashes = np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) if len(w) > 7 else 1 << 32 for w in distinct])
    texts = np.split(codes, np.cumsum(lengths)[:-1])
    first: dict[int, int] = {}
    for i, own in enumerate(texts):
        rare = int(hashes[own].min()) if len(own) else 1 << 32
        rare = rare if rare < 1 << 32 else -1 - i
        if rare not in first or toxic[i] > toxic[first[rare]]:
            first[rare] = i
    seen = np.zeros((2, len(number)))
    for i in first.values():
        own, uses = np.unique(texts[i], return_counts=True)
        used, place = np.unique(forms[own], return_inverse=True)
        seen[int(toxic[i]), used] += np.minimum(np.bincount(place.ravel(), np.repeat(uses, forms.shape[1])), most)
    seen[:, 0] = 0
    base = np.clip(np.mean([toxic[i] for i in first.values()]), 1e-3, 0.9)
    total = seen.sum(axis=0)
    share = seen[1] / np.maximum(total, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        odd = np.where(share > 0, share * np.log(share / base), 0) + (1 - share) * np.log(
            np.maximum(1 - share, 1e-9) / (1 - base))
    telling = (share > max(0.7, base)) & (total * odd > np.log(100 * max(1, len(number))))
    return telling[forms].any(axis=1)


def drawn(labelled: DataFrame, toxic: str, key: str, most: int) -> DataFrame:
    """All rows if they are at most ``most``. Else about an eighth of ``most`` are
    toxic ones and the rest others, or all of a label that has fewer. The hash of
    ``key`` chooses, so that drawing again changes nothing."""
    sizes = {int(r[toxic]): r["count"] for r in labelled.groupBy(toxic).count().collect()}
    if sum(sizes.values()) <= most:
        return labelled
    # Words must stand out against many other documents, so toxic ones get the smaller part.
    shares = [min(1.0, most * part / sizes.get(label, 1)) for label, part in ((0, 7 / 8), (1, 1 / 8))]
    at = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.where(at < F.when(F.col(toxic) == 1, shares[1]).otherwise(shares[0]))


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id",
        sample_documents: int = 8000, clean_share: float = 3.0) -> ToxicityModel | None:
    """A model from documents labelled 0 or 1; None without labels of both kinds.

    Fitted on the about ``sample_documents`` documents that :func:`drawn`
    chooses, which is all that the driver holds. See :func:`learned`.
    """
    rows = labelled.where(F.col(toxic).isNotNull() & F.col(text).isNotNull())
    sample = (drawn(rows, toxic, key, sample_documents).orderBy(F.xxhash64(key, F.lit(11)))
              .select(text, toxic).toArrow().to_pydict())
    return learned(sample[text], np.array(sample[toxic], float), clean_share)


def learned(texts: list[str], labels: np.ndarray, clean_share: float = 3.0, steps: int = 60) -> ToxicityModel | None:
    """A model from texts in random order. All toxic ones and the first
    ``clean_share`` times as many others (200 at least) train the chain; all texts
    calibrate the score."""
    if len(set(labels)) < 2:
        return None
    lengths, all_words = [], []
    for text in texts:
        own = words_of(text)
        lengths.append(len(own))
        all_words.append(pd.factorize(np.array(own, object)))
    lengths = np.array(lengths)
    own_codes, distinct = pd.factorize(np.concatenate([w for _, w in all_words]))
    offsets = np.cumsum([0] + [len(w) for _, w in all_words])
    codes = np.concatenate([own_codes[o + c] for o, (c, _) in zip(offsets, all_words)])
    del all_words
    telling = telling_words(codes, lengths, distinct, labels)
    hashed = np.column_stack([np.array([features(w) for w in distinct], np.int64).reshape(len(distinct), -1),
                              np.full(len(distinct), FEATURES)])
    clean = np.flatnonzero(labels == 0)
    chosen = np.zeros(len(texts), bool)
    chosen[labels == 1] = chosen[clean[:max(200, int(clean_share * labels.sum()))]] = True
    trained = np.repeat(chosen, lengths)
    known, used = np.unique(codes[trained], return_inverse=True)
    flat = hashed[known]
    tags = (telling[codes] & np.repeat(labels == 1, lengths))[trained].astype(float)
    model = ToxicityModel(np.zeros(FEATURES + 1), np.zeros((2, 2)), np.zeros(3))
    full = lengths[chosen & (lengths > 0)]
    inside = np.ones(len(tags), bool)
    inside[np.cumsum(full) - full] = False
    seen = np.zeros((2, 2))
    after = np.flatnonzero(inside)
    np.add.at(seen, (tags[after - 1].astype(int), tags[after].astype(int)), 1)
    mean, square = [np.zeros(FEATURES + 1), np.zeros((2, 2))], [np.zeros(FEATURES + 1), np.zeros((2, 2))]
    for step in range(1, steps + 1):  # Adam on the log-likelihood
        scores = model.weights[flat].sum(axis=1)
        p, pairs = marginals(scores[used], full, model.follow)
        per_word = np.bincount(used, tags - p, len(known))
        slope = np.bincount(flat.ravel(), np.repeat(per_word, flat.shape[1]), FEATURES + 1)
        for k, (value, g) in enumerate(((model.weights, slope - 0.01 * model.weights),
                                        (model.follow, seen - pairs - 0.01 * model.follow))):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            value += 0.2 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    scores, ends = model.weights[hashed].sum(axis=1), np.cumsum(lengths)
    evidence = np.concatenate([model.evidence(scores[codes[ends[a] - lengths[a]:ends[b - 1]]], lengths[a:b])[0]
                               for a, b in slices(texts)])
    x = np.column_stack([np.ones(len(texts)), evidence])
    for _ in range(25):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ model.calibration, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        change = np.linalg.solve(curve, x.T @ (labels - p) - 0.1 * model.calibration)
        model.calibration = model.calibration + change * min(1, 2 / max(1e-9, np.abs(change).max()))
    return model


def assess(model: ToxicityModel, text: Column) -> Column:
    """A struct of :data:`RESULT` for each text: its score from 0 to 1, the
    number of toxic words and where they stand. NULL and empty texts have no
    toxic word and get the lowest score."""
    held = shared(model)

    @F.pandas_udf(RESULT)
    def toxicity(texts: pd.Series) -> pd.DataFrame:
        known = [t if isinstance(t, str) else None for t in texts]
        parts = [held.value.predict(known[a:b]) for a, b in slices(known)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
            {"score": [], "toxic_words": [], "spans": []})

    return toxicity(text)


def document_toxicity(spark: SparkSession, tables: str, sample_documents: int = 8000) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read(spark, tables, "labels").select("doc_id", "toxic").where(~held_out & F.col("toxic").isNotNull())
    # The sampled labels have a bounded number, so that the texts need no shuffle.
    few = drawn(labels, "toxic", "doc_id", sample_documents)
    model = fit(documents.join(F.broadcast(few), "doc_id"), sample_documents=sample_documents)
    scored = (documents.select("doc_id", held_out.alias("held_out"), assess(model, F.col("text")).alias("r"))
              if model else documents.select("doc_id", held_out.alias("held_out"), F.struct(
                  F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("toxic_words"),
                  F.array().cast("array<struct<start: int, end: int>>").alias("spans")).alias("r")))
    return scored.select("doc_id", "held_out", "r.score", (F.col("r.score") >= 0.7).cast("int").alias("predicted"),
                         "r.toxic_words", "r.spans")
