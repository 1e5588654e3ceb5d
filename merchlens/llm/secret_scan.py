"""Search for secrets in texts: fixed patterns, and a character model for the rest."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from merchlens.llm.common import saved

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_DIGIT = re.compile(r"[0-9]")
#: Runs without spaces that could be a secret: of 16 characters with a letter or digit among them,
#: or of 8 with both.
LONG = 16
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?:(?=[+/_=-]*[A-Za-z0-9])[A-Za-z0-9+/_=-]{16,}"
                        r"|(?=[A-Za-z+/_=-]{0,15}[0-9])(?=[0-9+/_=-]{0,15}[A-Za-z])[A-Za-z0-9+/_=-]{8,15})")

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of assignments, access keys and long hexadecimal numbers, by start."""
    found = []
    low = text.lower()
    if any(x in low for x in ("passw", "secret", "token", "api")):
        found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    if _DIGIT.search(text) or _HEX.search(text):
        found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Every run of 16 or more key characters, and of 8 or more with letters and digits."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def outside(text: str, run: tuple[int, int], known: list[Span]) -> list[tuple[int, int]]:
    """The parts of a candidate beside the spans in ``known`` that are long enough to be candidates."""
    parts, at = [], run[0]
    for start, end, _ in [*known, (run[1], run[1], "")]:
        if end > at:
            stop = min(start, run[1])
            parts += [(at + a, at + b) for a, b in candidates(text[at:stop])] if stop > at else []
            at = max(at, end)
        if at >= run[1]:
            break
    return parts


#: What the model sees at once: a piece of a candidate, and some characters on either side.
BEFORE, INSIDE, AFTER = 24, 48, 8
_WIDTH = BEFORE + INSIDE + AFTER
#: Classes: 0 nothing, 1-26 a-z, 27-52 A-Z, 53-62 digits, then marks, white space, others.
_CLASS = np.full(256, 79, np.uint8)
for _i, _c in enumerate("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-.:,;\"'@ \n"):
    _CLASS[ord(_c)] = _i + 1
_CLASSES = 80


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """Parts of a candidate that the model sees one by one; each overlaps half of the next."""
    last = max(start, end - INSIDE)
    return [(at, min(end, at + INSIDE)) for at in (*range(start, last, INSIDE // 2), last)]


def windows(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
    """Character classes around each span, aligned at its start."""
    out = np.zeros((len(spans), _WIDTH), np.uint8)
    for row, (start, end) in zip(out, spans, strict=True):
        for at, part in ((BEFORE - min(BEFORE, start), text[max(0, start - BEFORE):start]),
                         (BEFORE, text[start:min(end, start + INSIDE)]),
                         (BEFORE + INSIDE, text[end:end + AFTER])):
            row[at:at + len(part)] = _CLASS[np.frombuffer(part.encode("latin-1", "replace"), np.uint8)]
    return out


@dataclass
class CharacterModel:
    """Convolution over characters, the maximum over places, and a logistic output."""

    kernels: np.ndarray  # width, classes, filters
    offset: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    threshold: float = 1.0

    def _convolve(self, x: np.ndarray) -> np.ndarray:
        width = len(self.kernels)
        places = x.shape[1] - width + 1
        return sum(self.kernels[k][x[:, k:k + places]] for k in range(width)) + self.offset

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability that each window holds a secret, 1,000 windows at a time."""
        parts = [np.maximum(self._convolve(x[i:i + 1000]).max(1), 0) @ self.weights + self.bias
                 for i in range(0, len(x), 1000)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]), -30, 30)))

    def parameters(self) -> np.ndarray:
        """Everything that is learned, but the threshold, as one row of numbers."""
        return np.concatenate([self.kernels.ravel(), self.offset, self.weights, [self.bias]])

    def replaced(self, parameters: np.ndarray) -> CharacterModel:
        """A model of the same shape with these ``parameters``."""
        size, filters = self.kernels.size, len(self.offset)
        kernels, offset, weights, bias = np.split(parameters.copy(), [size, size + filters, size + 2 * filters])
        return CharacterModel(kernels.reshape(self.kernels.shape), offset, weights, float(bias[0]), self.threshold)

    def learn(self, x: np.ndarray, y: np.ndarray, pace: float, rng: np.random.Generator) -> None:
        """Go once over all findings in batches, both labels having the same weight."""
        share = y.mean()
        weight = np.clip(np.where(y, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6)), 0, 10)
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 32)):
            seen = self._convolve(x[part])
            place, top = seen.argmax(1), seen.max(1)
            hidden = np.maximum(top, 0)
            p = 1 / (1 + np.exp(-np.clip(hidden @ self.weights + self.bias, -30, 30)))
            error = weight[part] * (p - y[part]) / len(part)
            back = np.outer(error, self.weights) * (top > 0)
            self.weights -= pace * 10 * (hidden.T @ error)
            self.bias -= pace * 10 * error.sum()
            self.offset -= pace * 10 * back.sum(0)
            rows = np.arange(len(part))[:, None]
            for k in range(len(self.kernels)):
                np.subtract.at(self.kernels[k], (x[part][rows, place + k], np.arange(len(self.offset))),
                               pace * 10 * back)


def train(x: np.ndarray, y: np.ndarray, recall: float = 0.99, filters: int = 24, width: int = 5,
          rounds: int = 12, rate: float = 0.05, seed: int = 0) -> CharacterModel:
    """Fit by gradient descent on batches; the threshold keeps ``recall`` of held-out secrets.

    Among thresholds that keep that share, the highest is taken.
    """
    rng = np.random.default_rng(seed)
    model = CharacterModel(rng.normal(0, 0.2, (width, _CLASSES, filters)), np.zeros(filters),
                           rng.normal(0, 0.3, filters))
    order = rng.permutation(len(x))
    held_out, fit = order[::4], np.delete(order, np.s_[::4])
    for turn in range(rounds):
        model.learn(x[fit], y[fit], rate * (1 - turn / rounds), rng)
    secrets = held_out[y[held_out]]
    if len(secrets):
        model.threshold = float(np.quantile(model.scores(x[secrets]), 1 - recall, method="lower"))
    return model


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Every different candidate of ``docs`` with its context: ``seen``, ``secret`` and ``short``.

    A candidate is labelled a secret when a fixed pattern finds it. The rest,
    such as addresses, card numbers and long words, are labelled harmless.
    ``short`` ones have fewer than 16 characters.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for text in batch["text"].to_pylist():
                if not text or not (runs := candidates(text)):
                    continue
                known = pattern_spans(text)
                spans = [piece for run in runs for piece in pieces(*run)]
                rows += [w.tobytes() for w in windows(text, spans)]
                labels += [any(a < end and start < b for a, b, _ in known) for start, end in spans]
            short = [row[BEFORE + LONG - 1] == 0 for row in rows]  # nothing so far from the candidate's start
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.binary()), pa.array(labels, pa.bool_()), pa.array(short, pa.bool_())],
                ["seen", "secret", "short"])

    # Written once, so that counting and sharing out don't search the texts again.
    return saved(docs.select("text").mapInArrow(find, "seen binary, secret boolean, short boolean").distinct(),
                 "findings")


def made_up_findings(n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``n`` random secrets of common layouts and ``n`` harmless runs, in plain surroundings.

    They teach the model kinds that the documents at hand may not show: keys in
    other alphabets, and card and phone numbers, dates, file names and versions.
    """
    rng = np.random.default_rng(seed)
    hexadecimal, digits = "0123456789abcdef", "0123456789"
    letters = "abcdefghijklmnopqrstuvwxyz"
    full = letters + letters.upper() + digits
    words = ("page chapter version report image user order item draft photo invoice section release final "
             "copy note level part data table").split()
    places = words + ("com org www api docs blog news users projects organisations settings account billing "
                      "products category search archive images assets static public services webhooks events "
                      "reports dashboard overview support download library question history member team "
                      "shop forum media content wiki index").split()

    def draw(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(alphabet), int(rng.integers(low, high))))

    def secret() -> str:
        start = str(rng.choice(["", "", "", "sk_live_", "ghp_", "xoxb-", "key-"]))
        kinds = [hexadecimal, hexadecimal.upper(), full, full + "+/", full + "_-", letters,
                 letters + letters.upper()]
        return start + draw(kinds[int(rng.integers(len(kinds)))], 16, 64)

    def harmless() -> str:
        kind = int(rng.integers(5))
        if kind == 0:
            return draw(digits, 16, 22)
        if kind == 1:
            return "-".join(draw(digits, 2, 5) for _ in range(int(rng.integers(5, 8))))
        if kind == 4:  # words only, joined or not
            mark = str(rng.choice(["", "-", "_", "/"]))
            return mark.join(str(rng.choice(places)) for _ in range(int(rng.integers(3, 7))))
        mark = str(rng.choice(["-", "_", "/"]))
        parts = [str(rng.choice(words)) for _ in range(int(rng.integers(3, 7)))] + [draw(digits, 1, 9)]
        return mark.join(x.title() if kind == 2 else x for x in parts)

    def path() -> str:
        parts = [str(rng.choice(places)) for _ in range(int(rng.integers(3, 12)))]
        parts.insert(int(rng.integers(len(parts))), str(rng.choice(["v1", "v2", "2024", draw(digits, 1, 7)])))
        return "/".join(parts)

    rows, labels = [], [True] * n + [False] * n
    for is_secret in labels:
        before = " ".join(str(rng.choice(words)) for _ in range(5)) + str(rng.choice([" ", ": ", ' "', "\n"]))
        value = (secret() if is_secret else harmless())
        if rng.random() < 0.3:  # an address, or a secret at the end of one
            value = path() + "/" + value if is_secret else path()
        text, end = before + value + " and so on", len(before) + len(value)
        rows.append(windows(text, pieces(len(before), end)[-1:])[0])
    return np.array(rows), np.array(labels)


def made_up_short_findings(n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``n`` random passwords of 8 to 15 characters, and ``n`` harmless runs.

    These are words with a number at one end, and numbers with a unit. The words are
    strung together from syllables, so that the model learns no particular ones.
    """
    rng = np.random.default_rng(seed)
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    starts = "b c d f g h k l m n p r s t v w br ch cr dr fl gr pl pr qu sh sp st th tr".split()
    middles, ends = "a e i o u ai ea ee ie io oo ou".split(), ["", "", *"n r s t l m nd ng nt rt ck st ss".split()]
    units = "km kg mph px min mm kwh usd eur rpm dpi mb gb th x".split()

    def draw(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(alphabet), int(rng.integers(low, high))))

    def word() -> str:
        return "".join(str(rng.choice(x)) for _ in range(int(rng.integers(1, 5))) for x in (starts, middles, ends))

    def secret() -> str:
        alphabet = letters + digits + (letters.upper() if rng.random() < 0.7 else "")
        value = list(draw(alphabet, 6, 14) + draw(digits, 1, 2) + draw(letters, 1, 2))
        return "".join(rng.permutation(value))

    def harmless() -> str:
        mark, name = str(rng.choice(["", "", "-", "_", "/"])), word()
        if rng.random() < 0.2:
            return draw(digits, 5, 9) + mark + str(rng.choice(units))
        name = (name, name.title(), name.upper())[int(rng.integers(3))]
        parts = [name + (mark + word() if len(name) < 6 and rng.random() < 0.4 else ""),
                 draw(digits, 1, 5)]
        return mark.join(parts[::-1] if rng.random() < 0.2 else parts)

    rows, labels = [], []
    for is_secret in [True] * n + [False] * n:
        value = secret() if is_secret else harmless()
        while not 8 <= len(value) < LONG:
            value = secret() if is_secret else harmless()
        before = " ".join(word() for _ in range(5)) + str(rng.choice([" ", ": ", ' "', "\n"]))
        rows.append(windows(before + value + " and so on", [(len(before), len(before) + len(value))])[0])
        labels.append(is_secret)
    return np.array(rows), np.array(labels)


#: Scores of held-out secrets are counted in steps of one in so many.
SCORE_STEPS = 100_000


@dataclass
class SecretModels:
    """One model for long candidates and one for short ones, which tell less."""

    long: CharacterModel
    short: CharacterModel

    def is_secret(self, texts: list[str], runs: list[tuple[int, tuple[int, int]]]) -> np.ndarray:
        """Whether each (text, (start, end)) candidate is one, by its most suspicious piece."""
        found = np.zeros(len(runs), bool)
        short = np.array([end - start < LONG for _, (start, end) in runs], bool)
        for model, own in ((self.long, np.flatnonzero(~short)), (self.short, np.flatnonzero(short))):
            seen = [(k, piece) for k in own.tolist() for piece in pieces(*runs[k][1])]
            for at in range(0, len(seen), 1000):
                part = seen[at:at + 1000]
                scores = model.scores(np.concatenate([windows(texts[runs[k][0]], [piece]) for k, piece in part]))
                found[[k for (k, _), score in zip(part, scores, strict=True) if score >= model.threshold]] = True
        return found


def shared_out(found: DataFrame, first: dict[bool, CharacterModel], size: int) -> DataFrame:
    """``labelled_findings`` in shares of about ``size``, one row each: short, share and findings.

    A run that no pattern finds may still be a secret. So runs that a ``first``
    model takes for secrets are left out, and aren't learned as harmless.
    """
    def sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch["seen"].to_pylist()), np.uint8).reshape(-1, _WIDTH)
            keep, short = (np.array(batch[c].to_pylist(), bool) for c in ("secret", "short"))
            for kind, model in first.items():
                own = np.flatnonzero(short == kind)
                keep[own] |= model.scores(x[own]) < model.threshold
            yield batch.filter(pa.array(keep))

    counts = {r["short"]: -(-r["count"] // size) for r in found.groupBy("short").count().collect()}
    shares = F.when(F.col("short"), counts.get(True, 1)).otherwise(counts.get(False, 1))
    share = F.pmod(F.xxhash64("seen"), shares.cast("long")).alias("share")
    dealt = (found.mapInArrow(sure, found.schema).groupBy("short", share)
             .agg(F.sort_array(F.collect_list(F.struct("seen", "secret"))).alias("findings")))
    return saved(dealt.repartition(max(1, sum(counts.values()))), "shares")


def fit_models(docs: DataFrame, share_size: int, rounds: int = 12, rate: float = 0.05) -> SecretModels:
    """Models of all findings in ``docs`` and of made-up ones.

    The findings are dealt out in shares. In each round every share goes on from
    the same model, in a task of its own, and the mean of what they learn is the
    next model. Made-up findings are learned with every share, so they weigh
    the same however many documents there are. Half of the secrets are also learned
    without the keyword before them, so that the model knows what the value looks
    like too. Thresholds come from a quarter of each share that is never learned.
    """
    # A short password may read like a name with a number; to find nearly all would mark most such names.
    recall = {False: 0.99, True: 0.9}
    more = {False: made_up_findings(share_size // 4), True: made_up_short_findings(share_size // 8)}
    models = {short: train(*more[short], recall[short]) for short in more}
    shares = shared_out(labelled_findings(docs), models, share_size).rdd

    def examples(row: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows and labels of a share, and which of them are held out."""
        x = np.frombuffer(b"".join(f["seen"] for f in row["findings"]), np.uint8).reshape(-1, _WIDTH)
        y = np.array([f["secret"] for f in row["findings"]], bool)
        bare = x[y][::2].copy()
        bare[:, :BEFORE] = 0
        x = np.concatenate([x, bare, more[row["short"]][0]])
        y = np.concatenate([y, np.ones(len(bare), bool), more[row["short"]][1]])
        return x, y, np.random.default_rng(row["share"]).permutation(len(x)) % 4 == 0

    for turn in range(rounds):
        def learned(row: Row, turn: int = turn, models: dict[bool, CharacterModel] = models) -> tuple[bool, np.ndarray]:
            x, y, held_out = examples(row)
            model = models[row["short"]].replaced(models[row["short"]].parameters())
            model.learn(x[~held_out], y[~held_out], rate * (1 - turn / rounds),
                        np.random.default_rng([turn, row["share"]]))
            return row["short"], np.append(model.parameters(), 1.0)

        sums = shares.map(learned).reduceByKey(np.add).collectAsMap()
        # Rounded, as the order of a sum changes its last digits.
        models = models | {short: models[short].replaced(np.round(x[:-1] / x[-1], 9)) for short, x in sums.items()}

    def scores(row: Row) -> list[tuple[tuple[bool, int], int]]:
        x, y, held_out = examples(row)
        steps, counts = np.unique(np.floor(models[row["short"]].scores(x[held_out & y]) * SCORE_STEPS),
                                  return_counts=True)
        return [((row["short"], int(step)), int(n)) for step, n in zip(steps, counts, strict=True)]

    held_out = sorted(shares.flatMap(scores).reduceByKey(int.__add__).collect())
    for short, model in models.items():
        own = [(step, n) for (kind, step), n in held_out if kind == short]
        if own:
            upto = np.cumsum([n for _, n in own])
            place = int((1 - recall[short]) * (upto[-1] - 1))
            model.threshold = own[int(np.searchsorted(upto, place, side="right"))][0] / SCORE_STEPS
    return SecretModels(models[False], models[True])


def find_spans(texts: list[str], models: SecretModels) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the fixed patterns, and those with what the model adds."""
    base = [pattern_spans(x) for x in texts]
    found = [list(spans) for spans in base]
    runs = [(i, part) for i, text in enumerate(texts) for run in candidates(text)
            for part in outside(text, run, base[i])]
    for k in np.flatnonzero(models.is_secret(texts, runs)).tolist():
        i, run = runs[k]
        found[i].append((*run, "model"))
    for spans in found:
        spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return list(zip(base, found, strict=True))


def scan_secrets(docs: DataFrame, share_size: int = 8_000) -> DataFrame:
    """Secrets in the whole text of every document.

    Fixed patterns find assignments such as ``token = "..."``, access keys and
    long hexadecimal numbers. A convolutional network then scores every other
    run of 16 or more key characters, over its whole length, and what such a run
    holds beside a pattern's finding, and adds those above its threshold. A
    second one does so for runs of 8 or more with letters and digits. They are
    trained on every finding of the fixed patterns and every other run of the
    documents themselves, in shares of about ``share_size``, and on made-up ones
    of other kinds.

    Returns doc_id, pattern_spans and all_spans (``kind:start:end`` in
    characters, end exclusive, by start), n_assign, n_access, n_hex and
    n_model, one row per input row. Missing and empty texts hold nothing.
    """
    models = fit_models(docs, share_size)

    def text_of(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans([x or "" for x in batch["text"].to_pylist()], models)
            counts = [pa.array([sum(s[2] == kind for s in spans) for _, spans in found], pa.int64())
                      for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([text_of(x) for x, _ in found], pa.string()),
                 pa.array([text_of(x) for _, x in found], pa.string()), *counts],
                ["doc_id", "pattern_spans", "all_spans", *(f"n_{kind}" for kind in KINDS)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, pattern_spans string, all_spans string, "
              + ", ".join(f"n_{kind} long" for kind in KINDS))


def without_secrets(docs: DataFrame, mark: str = "[removed]", share_size: int = 8_000) -> DataFrame:
    """``docs`` with every span that ``scan_secrets`` finds replaced by ``mark``.

    All rows and columns stay; ``n_chars``, if there is one, follows the text.
    """
    models = fit_models(docs, share_size)
    at = docs.columns.index("text")

    def remove(text: str, spans: list[Span]) -> str:
        parts, done = [], 0
        for start, end, _ in spans:
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = find_spans([x or "" for x in texts], models)
            new = [remove(x, spans) if spans else x for x, (_, spans) in zip(texts, found, strict=True)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    cleaned = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return cleaned
