"""Language identification by averaged subword embeddings and a linear softmax."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_MAYBE_LETTER = re.compile(r"[^\W\d_]")
_LENGTHS = (2, 3, 4)
#: Lengths in bytes at which the bound of accepted texts is set: short texts vary more.
_SIZES = (4, 8, 16, 32, 64, 128, 256, 512, 1024)
#: With many languages, fewer texts of each are learned from: about so many in all, but ten of each.
_MOST_TEXTS = 20_000
#: Longer texts are learned from by a stretch of this many characters.
_STRETCH = 20_000
#: Share of a language's subwords that is taken to be new in any text.
_NEW = 0.1
#: A-Z to a-z; digits, white space and ASCII punctuation to spaces; other bytes stay.
_FOLD = np.array([b if b >= 128 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32
                  for b in range(256)], np.uint32)


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _MAYBE_LETTER.finditer(text))


def subwords(data: bytes, buckets: int) -> np.ndarray:
    """Bucket of every run of 2 to 4 bytes of a UTF-8 text, with one space between words."""
    folded = _FOLD[np.frombuffer(b" " + data + b" ", np.uint8)]
    folded = folded[np.append(True, (folded[1:] != 32) | (folded[:-1] != 32))]
    found, key = [], folded
    for length in _LENGTHS:
        key = key[:-1] * np.uint32(257) + folded[length - 1:]
        mixed = (key ^ np.uint32(length * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        found.append(mixed >> np.uint32(32 - buckets.bit_length() + 1))
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """``table`` holds each bucket's embedding, and last how familiar the bucket is.

    With few languages, the embeddings are stored times the softmax weights:
    that layer is linear, so averaging the products gives the same scores.
    ``bounds`` has the least familiarity of an accepted text per length of ``_SIZES``.
    """

    languages: list[str]
    table: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    bounds: np.ndarray | None = None

    def read(self, text: str) -> tuple[np.ndarray, float]:
        """Scores per language and familiarity, averaged over all subwords of the whole text."""
        data, step, total, n = text.encode(), 1 << 18, np.zeros(self.table.shape[1]), 0
        for i in range(0, len(data), step):  # parts overlap, so that no subword is lost
            found = subwords(data[i:i + step + _LENGTHS[-1] - 1], len(self.table))
            total += np.ones(len(found), np.float32) @ self.table.take(found, 0)
            n += len(found)
        total /= max(n, 1)
        return total[:-1] @ self.weights + self.bias, float(total[-1])

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text is in any learned language."""
        if not text or not has_letter(text):
            return UNKNOWN, 0.0, False
        margins, familiar = self.read(text)
        p = softmax(margins / self.temperature)
        size = max(0, int(np.searchsorted(_SIZES, len(text.encode()), "right")) - 1)
        return (self.languages[int(p.argmax())], float(p.max()),
                self.bounds is None or familiar >= self.bounds[size])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def familiarity(data: list[bytes], target: np.ndarray, buckets: int, false_rejections: float,
                rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """How familiar each bucket is, and the least familiarity of accepted texts per length.

    A bucket is as familiar as it is frequent in the language that uses it
    most, so a text in several learned languages is familiar too. For the
    bounds, every text is read twice: by the frequencies of all other texts, as
    a new text in a known language, and by those of the other languages only, as
    a text in a language that was never learned. The bound lies halfway between
    the two where they are apart. Where they overlap, at most
    ``false_rejections`` of the texts of any known language fall below it.
    """
    def tally(of: np.ndarray) -> np.ndarray:
        return sum((np.bincount(subwords(data[i], buckets), minlength=buckets) for i in of),
                   np.zeros(buckets, np.int64))

    def log_share(share: np.ndarray) -> np.ndarray:
        return np.log((1 - _NEW) * buckets * share + _NEW)

    groups = [np.flatnonzero(target == k) for k in range(target.max() + 1)]
    most, second, owner = np.zeros(buckets), np.zeros(buckets), np.full(buckets, -1)
    for k, group in enumerate(groups):
        counts = tally(group)
        share = counts / max(counts.sum(), 1)
        second = np.maximum(second, np.minimum(most, share))
        owner[share > most] = k
        most = np.maximum(most, share)
    lowest, strange = np.full(len(_SIZES), np.inf), [[] for _ in _SIZES]
    for k, group in enumerate(groups):
        counts, others = tally(group), np.where(owner == k, second, most)
        known = [[] for _ in _SIZES]
        for i in group:
            whole = tally([i]) if len(group) > 1 else None
            for at, size in enumerate(_SIZES):
                start = int(rng.integers(max(1, len(data[i]) - size + 1)))
                part = data[i][start:start + size]
                if len(part) < size or not has_letter(part.decode(errors="ignore")):
                    continue
                found = subwords(part, buckets)
                own = np.bincount(found, minlength=buckets) if whole is None else whole
                share = (counts[found] - own[found]) / max(counts.sum() - own.sum(), 1)
                known[at].append(log_share(np.maximum(share, others[found])).mean())
                if len(groups) > 1:
                    strange[at].append(log_share(others[found]).mean())
        lowest = np.minimum(lowest, [np.quantile(x, false_rejections) if x else np.inf for x in known])
    highest = np.array([np.quantile(x, 0.99) if x else np.log(_NEW) for x in strange])
    bounds = np.where(highest < lowest, (highest + lowest) / 2, lowest)
    for at in range(len(bounds)):  # no text was that long: as for the length before
        if np.isinf(bounds[at]):
            bounds[at] = bounds[at - 1] if at else -np.inf
    return log_share(most), bounds


def train(texts: list[str], languages: list[str], buckets: int = 1 << 16, size: int = 16,
          rounds: int = 4, rate: float = 0.5, false_rejections: float = 0.001,
          seed: int = 0) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent, then calibrate.

    A fifth of the texts is held out. On it, a temperature is chosen that makes
    scores honest probabilities. Which texts are accepted is a matter of their
    subwords and not of these scores, see ``familiarity``: scores only compare
    the learned languages, and one of them is the likeliest for any text.
    Half of the steps see a random stretch of a text, so that short texts and
    long ones are judged alike.
    """
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    target = np.array([names.index(x) for x in languages])
    embeddings = rng.normal(0, 0.1, (buckets, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(names)), np.float32), np.zeros(len(names), np.float32)
    order = rng.permutation(len(texts))
    held_out, fit = order[::5], np.delete(order, np.s_[::5]) if len(order) > 4 else order
    data = [x.encode() for x in texts]
    for turn in range(rounds):
        pace = rate * (1 - turn / rounds)
        for i in rng.permutation(fit):
            part = data[i]
            if rng.random() < 0.5 and len(part) > 60:
                start = rng.integers(len(part) - 40)
                part = part[start:start + int(rng.integers(40, 400))]
            found, times = np.unique(subwords(part, buckets), return_counts=True)
            share = (times / times.sum()).astype(np.float32)
            mean = share @ embeddings[found]
            error = softmax(mean @ weights + bias)
            error[target[i]] -= 1
            back = weights @ error
            weights -= pace * np.outer(mean, error)
            bias -= 0.1 * pace * error
            # Each embedding moves by its share; scaled up as shares are small.
            embeddings[found] -= pace * np.outer(np.minimum(share * 50, 1), back)
    familiar, bounds = familiarity(data, target, buckets, false_rejections, rng)
    if len(names) <= size:
        embeddings, weights = embeddings @ weights, np.eye(len(names), dtype=np.float32)
    model = LanguageModel(names, np.column_stack([embeddings, familiar]).astype(np.float32), weights, bias,
                          bounds=bounds)
    # Whole texts and stretches of a few words from them.
    checks = [(x, target[i]) for i in held_out
              for x in (texts[i], texts[i][len(texts[i]) // 2:][:rng.integers(8, 60)]) if has_letter(x)]
    if checks:
        margins, truth = np.array([model.read(x)[0] for x, _ in checks]), np.array([x for _, x in checks])

        def loss(t: float) -> float:
            p = np.array([softmax(m / t) for m in margins])
            return -np.log(np.maximum(p[np.arange(len(p)), truth], 1e-9)).mean()

        if (margins.argmax(1) == truth).any():
            model.temperature = min((0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.5, 2.0, 4.0), key=loss)
    return model


def labelled_sample(docs: DataFrame, per_language: int, seed: int = 0) -> list[tuple[str, str]]:
    """About ``per_language`` labelled (text, lang) rows of every language, chosen by id.

    Every row is chosen or not by a hash of its id and the number of rows of its
    language, so the sample is the same on each run and nothing is shuffled.
    Of a text over 20,000 characters, a stretch of that length is taken, from a
    place that the same hash decides.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = [(r["lang"], r["count"]) for r in rows.groupBy("lang").count().collect()]
    if not counts:
        return []
    span, each = 1 << 31, min(per_language, max(10, _MOST_TEXTS // len(counts)))
    chances = docs.sparkSession.createDataFrame(
        [(lang, min(span, span * each // n)) for lang, n in counts], "lang string, chance long")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    spare = F.greatest(F.char_length("text") - _STRETCH, F.lit(0))
    start = F.pmod(F.shiftrightunsigned(draw, 32), spare + 1).cast("int") + 1
    chosen = rows.join(F.broadcast(chances), "lang").where(F.pmod(draw, F.lit(span)) < F.col("chance")).select(
        "doc_id", F.substr("text", start, F.lit(_STRETCH)).alias("text"), "lang")
    return [(r["text"], r["lang"]) for r in sorted(
        chosen.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text"]))]


def fit_languages(docs: DataFrame, per_language: int = 1_000) -> LanguageModel | None:
    """A model of the values of ``lang``, from a sample of the labelled rows; None without any."""
    sample = [x for x in labelled_sample(docs, per_language) if has_letter(x[0])]
    return train([x[0] for x in sample], [x[1] for x in sample]) if sample else None


def identify_languages(docs: DataFrame, learn_from: Column | None = None,
                       per_language: int = 1_000) -> DataFrame:
    """Predicted language of every document.

    The model is fitted to a sample of about ``per_language`` documents of each
    value of ``lang`` among the rows where ``learn_from`` holds (all by
    default), and then reads the whole text of every document. Only the text
    decides a prediction.

    Returns doc_id, lang_pred, score (probability of lang_pred) and accepted,
    which is false where the text looks like none of the languages. Texts
    without letters, missing ones, and all texts when nothing is labelled, get
    ``und``, score 0, and are not accepted.
    """
    model = fit_languages(docs if learn_from is None else docs.where(learn_from), per_language)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(model, x) for x in batch["text"].to_pylist()]
            columns = zip(*found, strict=True) if found else [[]] * 3
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, k) for x, k in zip(columns, kinds, strict=True))],
                ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def judge(model: LanguageModel | None, text: str | None) -> tuple[str, float, bool]:
    """Language, score, and whether the text is accepted."""
    return model.predict(text) if model else (UNKNOWN, 0.0, False)


def in_known_languages(docs: DataFrame, per_language: int = 1_000) -> DataFrame:
    """Rows of ``docs``, with all columns, whose text ``identify_languages`` would accept.

    Where no row has a language, none is known to be foreign: every text with letters stays.
    """
    model = fit_languages(docs, per_language)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stay = [judge(model, x)[2] if model else has_letter(x or "") for x in batch["text"].to_pylist()]
            yield batch.filter(pa.array(stay, pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)
