"""Sampled segmentations of texts into SentencePiece tokens, and decoding."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: No piece reaches across the start of a run of spaces, a line break, or a word's closing mark: see ``Units``.
_ACROSS = re.compile(r"[^ ] |\n|[A-Za-zÀ-ɏ][.,]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: What ``Vocabulary.filters`` says of a run of characters.
_PIECE, _STARTS_PIECE = 1, 2
_FILTER_BITS = 18


@dataclass
class Vocabulary:
    """Pieces of a SentencePiece model, with spaces for its space marks.

    Plain values only, so that it travels to the tasks without the library.
    """

    pieces: list[bytes]
    bytes_at: list[int]
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # by length: hashes, ids, log-probabilities
    filters: list[np.ndarray]  # by length and first bits of the hash: may be a piece, may start a longer one
    byte_score: float


def load_vocabulary(path: str) -> Vocabulary:
    """Reads a model file. Pieces are drawn by their log-probabilities.

    A BPE model only ranks its pieces; their shares are then taken to follow
    Zipf's law. The text is used as it is, after one space, without Unicode
    normalisation.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    found, pieces, bytes_at = {}, [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(piece[1:-1], 16)]))
            bytes_at[pieces[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            text = piece.replace("▁", " ")
            if _ACROSS.search(text):
                raise ValueError(f"pieces that hold several words are not supported: {text!r}")
            pieces.append(text.encode())
            found[text] = i, model.get_score(i)
    scores = np.array([x[1] for x in found.values()])
    if scores.min() < -100:  # ranks, not log-probabilities
        scores = -np.log(np.argsort(np.argsort(-scores, kind="stable"), kind="stable") + 10.0)
    scores -= np.log(np.exp(scores).sum())
    tables, longest = [], max(map(len, found))
    filters = [np.zeros(1 << _FILTER_BITS, np.uint8) for _ in range(longest)]
    for length in range(1, longest + 1):
        at = [k for k, x in enumerate(found) if len(x) == length]
        codes = np.array([[ord(c) for c in x] for x in found if len(x) == length], np.uint64)
        codes = codes.reshape(-1, length)
        keys = np.zeros(len(at), np.uint64)
        for k in range(length):
            keys = keys * _BASE + codes[:, k] + np.uint64(1)
            filters[k][_filter_place(keys)] |= _PIECE if k == length - 1 else _STARTS_PIECE
        order = keys.argsort()
        ids = np.array([x[0] for x in found.values()], np.int32)[at]
        tables.append((keys[order], ids[order], scores[at][order]))
    return Vocabulary(pieces, bytes_at, tables, filters, float(scores.min()) - 1)


def _filter_place(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - _FILTER_BITS)


def uniform(key: np.ndarray, turn: int, place: np.ndarray | int = 0, use: int = 0) -> np.ndarray:
    """Numbers in (0, 1) that depend only on the row key, the turn, the place and the use."""
    step = np.asarray(place, np.uint64) + np.uint64((turn << 2 | use) << 48)
    x = key * np.uint64(0xD1342543DE82EF95) + (step + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    x >>= np.uint64(12)
    return (x + 0.5) / 2.0**52


class Units:
    """Texts, each after a space, as units that no piece reaches across.

    A unit starts at a run of spaces, at and after a line break, and at the full
    stop or comma that ends a word of letters only. ``hashes`` tells units apart.
    """

    def __init__(self, texts: list[str]) -> None:
        texts = [" " + x if x else "" for x in texts]
        self.text_sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.codes = codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        space, line = codes == ord(" "), codes == ord("\n")
        begins = line.copy()
        begins[1:] |= line[:-1] | (space[1:] & ~space[:-1])
        begins[(np.cumsum(self.text_sizes) - self.text_sizes)[self.text_sizes > 0]] = True
        letters = ((codes | np.uint32(32)) - np.uint32(ord("a")) < 26) | (codes >= ord("À")) & (codes <= ord("ɏ"))
        others = np.flatnonzero(~letters)
        before, mark = others[:-1], others[1:]
        closing = (codes[mark] == ord(".")) | (codes[mark] == ord(","))
        begins[mark[closing & (mark > before + 1) & (space | line)[before]]] = True
        self.starts = np.flatnonzero(begins)
        self.sizes = np.diff(self.starts, append=len(codes))
        x = (np.arange(len(codes)) - np.repeat(self.starts, self.sizes)).astype(np.uint64)  # place in the unit
        x *= np.uint64(0xD1342543DE82EF95)
        x += codes
        x *= _BASE
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
        self.hashes = np.add.reduceat(x, self.starts) if len(x) else x

    def places(self, chosen: np.ndarray) -> np.ndarray:
        """Places of all characters of some units, one unit after the other."""
        size = self.sizes[chosen]
        return np.repeat(self.starts[chosen] - (np.cumsum(size) - size), size) + np.arange(size.sum())


class Lattices:
    """Every way to cut some units into pieces.

    For each place in a unit, row by row: the piece of each length that starts
    there, and the log-probability that a segmentation of the rest starts with
    it. These come from exact sums over all segmentations, from the end back.
    """

    hashes: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    chances: np.ndarray
    choices: np.ndarray

    def after(self, common: Lattices) -> None:
        """Puts the units of ``common``, whose lattices are known already, before these."""
        self.starts = np.concatenate([common.starts, self.starts + len(common.ids)])
        for name in ("hashes", "codes", "sizes", "choices"):
            setattr(self, name, np.concatenate([getattr(common, name), getattr(self, name)]))
        width = max(common.ids.shape[1], self.ids.shape[1])
        for name, filler in (("ids", -1), ("scores", -np.inf), ("chances", 2.0)):
            parts = getattr(common, name), getattr(self, name)
            joined = np.full((sum(map(len, parts)), width), filler, parts[0].dtype)
            joined[:len(parts[0]), :parts[0].shape[1]] = parts[0]
            joined[len(parts[0]):, :parts[1].shape[1]] = parts[1]
            setattr(self, name, joined)

    def __init__(self, units: Units, chosen: np.ndarray, vocabulary: Vocabulary) -> None:
        self.hashes, self.sizes = units.hashes[chosen], units.sizes[chosen]
        self.codes = units.codes[units.places(chosen)]
        sizes, codes = self.sizes, self.codes
        n, hits = len(codes), []
        self.starts = np.cumsum(sizes) - sizes
        left = np.repeat(self.starts + sizes, sizes) - np.arange(n)
        marks = codes + np.uint64(1)
        at, keys = np.arange(n), np.zeros(n, np.uint64)
        for k, (hashes, ids, values) in enumerate(vocabulary.tables):
            keys = keys * _BASE + marks[at + k]
            kind = vocabulary.filters[k][_filter_place(keys)]
            maybe = np.flatnonzero(kind & _PIECE)
            if len(maybe):
                sought = keys[maybe]
                row = np.minimum(np.searchsorted(hashes, sought), len(hashes) - 1)
                hit = hashes[row] == sought
                hits.append((k, at[maybe[hit]], ids[row[hit]], values[row[hit]]))
            longer = np.flatnonzero((kind & _STARTS_PIECE).astype(bool) & (left[at] > k + 1))
            at, keys = at[longer], keys[longer]
        most = 1 + max((k for k, inside, *_ in hits if len(inside)), default=0)
        # One row for each length of a piece. The places with as much of their unit left stand
        # together, the longest unit first, so that all units are worked on side by side.
        count, longest = len(sizes), sizes.max(initial=0)
        rank = np.empty(count, np.int64)
        rank[np.argsort(-sizes, kind="stable")] = np.arange(count)
        many = count - np.searchsorted(np.sort(sizes), np.arange(longest + 1))
        group = np.cumsum(many) - many  # the first is for the ends of the units
        spot = group[left] + np.repeat(rank, sizes) - count
        scores, chances = np.full((most, n), -np.inf, np.float32), np.zeros((most, n), np.float32)
        self.ids = np.full((n, most), -1, np.int32)
        for k, inside, ids, values in hits:
            if k < most:
                scores[k, spot[inside]], self.ids[inside, k] = values, ids
        alone = self.ids[:, 0] < 0  # characters without a piece are written as bytes
        scores[0, spot[alone]] = vocabulary.byte_score * utf8_length(codes[alone])
        total = np.zeros(count + n)
        for size in range(1, longest + 1):
            width, first = min(size, most), group[size]
            here = slice(first - count, first - count + many[size])
            ahead = total[group[size - width:size][::-1, None] + np.arange(many[size])]
            ahead += scores[:width, here]
            top = ahead.max(0)
            ahead -= top
            shares = np.exp(ahead.astype(np.float32))
            sums = shares.sum(0)
            chances[:width, here] = shares / sums
            sums = np.log(sums)
            scores[:width, here] = ahead - sums
            total[first:first + many[size]] = top + sums
        possible = scores > -np.inf
        last = most - 1 - possible[::-1].argmax(0)
        chances = chances.cumsum(0)
        chances[np.arange(most)[:, None] >= last] = 2.0  # the last piece takes what rounding leaves
        self.choices = np.count_nonzero(possible, axis=0)[spot]
        self.scores, self.chances = (np.ascontiguousarray(x.T)[spot] for x in (scores, chances))


def utf8_length(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


def common_lattices(texts: list[str], vocabulary: Vocabulary) -> Lattices:
    """Lattices of the units that occur twice or more, to be used again for other texts."""
    units = Units(texts)
    _, first, times = np.unique(units.hashes, return_index=True, return_counts=True)
    return Lattices(units, first[times > 1], vocabulary)


def lattices_of(units: Units, vocabulary: Vocabulary, common: Lattices | None) -> tuple[Lattices, np.ndarray]:
    """Lattices of all distinct units, those of ``common`` first, and the number of each unit's lattice."""
    hashes, first, parts = np.unique(units.hashes, return_index=True, return_inverse=True)
    number, new = np.arange(len(first)), np.ones(len(first), bool)
    shared = len(common.hashes) if common else 0
    if shared:  # in the order of their hashes
        at = np.minimum(np.searchsorted(common.hashes, hashes), shared - 1)
        new = common.hashes[at] != hashes
        number = np.where(new, shared + np.cumsum(new) - 1, at)
    parts, chosen = number[parts], first[new]
    # Units that differ in spite of equal hashes get lattices of their own.
    codes = np.concatenate([common.codes if shared else units.codes[:0], units.codes[units.places(chosen)]])
    sizes = np.concatenate([common.sizes if shared else units.sizes[:0], units.sizes[chosen]])
    starts = np.cumsum(sizes) - sizes
    alike = sizes[parts] == units.sizes
    place = np.repeat(starts[parts] - units.starts, units.sizes) + np.arange(len(units.codes))
    equal = codes[np.minimum(place, len(codes) - 1)] == units.codes
    alone = np.flatnonzero(~(alike & np.logical_and.reduceat(equal, units.starts))) if len(parts) else parts
    parts[alone] = len(sizes) + np.arange(len(alone))
    lattices = Lattices(units, np.concatenate([chosen, alone]), vocabulary)
    if shared:
        lattices.after(common)
    return lattices, parts


def sample(texts: list[str], keys: np.ndarray, k: int, vocabulary: Vocabulary,
           common: Lattices | None = None) -> Iterator[tuple]:
    """Up to ``k`` different segmentations of each text, drawn without replacement.

    Yields (text number, rank, ids, log-probability, log of the inclusion
    probability). Each segmentation has its log-probability plus Gumbel noise;
    the ``k`` largest are a sample without replacement. They are found best
    first: the set of all segmentations has a known total, so the largest value
    in it can be drawn at once, and then the segmentation it belongs to. What
    is left falls into sets that branch off at one of its pieces. Their
    largest values are drawn below the last one, and the best set is next. All
    texts advance together, place by place. A segmentation's inclusion
    probability is the chance to exceed the best value not emitted.
    """
    units = Units(texts)
    sizes, codes = units.text_sizes, units.codes
    ends = np.cumsum(sizes)
    starts, n = ends - sizes, len(codes)
    lattices, parts = lattices_of(units, vocabulary, common)
    unit_start = units.starts
    node = np.repeat(lattices.starts[parts] - unit_start, units.sizes) + np.arange(n)
    stop = np.repeat(unit_start + units.sizes, units.sizes)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    most = lattices.ids.shape[1]

    rounds: list[dict] = []
    value = -np.log(-np.log(uniform(keys, 0)))  # of the best segmentation of each text
    lengths = np.zeros(n, np.uint8)
    at, barred, branch = unit_start, np.zeros(len(texts), np.int64), starts.copy()
    live = np.ones(len(texts), bool)
    for turn in range(1, k + 1):
        while len(at):  # one more piece in every unit that isn't finished
            owner = text_of[at]
            draw = uniform(keys[owner], turn, at - starts[owner])
            length = (lattices.chances[node[at]] > draw[:, None]).argmax(1) + 1
            lengths[at] = length
            ahead = at + length
            at = ahead[ahead < stop[at]]
        place = np.flatnonzero(lengths)
        size, owner = lengths[place].astype(np.int64), text_of[place]
        score = lattices.scores[node[place], size - 1].astype(float)
        sums = np.cumsum(score)
        here = np.flatnonzero((sizes > 0) & live)
        first = np.searchsorted(place, starts[here])
        before = np.zeros(len(texts))
        before[here] = sums[first] - score[first]
        total = np.zeros(len(texts))
        total[here] = np.add.reduceat(score, first) if len(here) else 0.0
        yielded = {"lengths": lengths, "total": total, "live": live}
        # The sets that branch off at each piece, from the place where this one itself branched off.
        others = -np.expm1(np.minimum(score, 0.0))
        again = np.flatnonzero((place == branch[owner]) & (barred[owner] > 0))
        rows = lattices.scores[node[place[again]]]
        gone = (barred[owner[again], None] >> np.arange(most)) & 1
        others[again] -= (np.exp(rows) * gone).sum(1)
        choices = lattices.choices[node[place]]
        choices[again] -= gone.sum(1)
        with np.errstate(divide="ignore"):
            mass = sums - score - before[owner] + np.log(np.maximum(others, 1e-12))
            noise = np.log(-np.log(uniform(keys[owner], turn, place - starts[owner], 1)))
        limit = -np.logaddexp(-value[owner], noise - mass)
        limit[(choices < 2) | (place < branch[owner]) | ~live[owner]] = -np.inf
        rounds.append(yielded | {"place": place, "limit": limit, "here": here, "first": first,
                                 "branch": branch, "barred": barred})
        # The best set of each text, among those of all segmentations so far.
        best = np.full(len(texts), -np.inf)
        source, chosen = np.zeros(len(texts), int), np.zeros(len(texts), int)
        for i, r in enumerate(rounds):
            top = np.full(len(texts), -np.inf)
            top[r["here"]] = np.maximum.reduceat(r["limit"], r["first"]) if len(r["here"]) else 0.0
            better = top > best
            hits = np.flatnonzero(r["limit"] == top[text_of[r["place"]]])
            where = np.zeros(len(texts), int)
            where[text_of[r["place"][hits]]] = hits
            best[better], source[better], chosen[better] = top[better], i, where[better]
        live, value = best > -np.inf, best
        if turn == k:
            break
        lengths, barred, branch = np.zeros(n, np.uint8), np.zeros(len(texts), np.int64), starts.copy()
        again = []
        for i, r in enumerate(rounds):
            mine = np.flatnonzero(live & (source == i))
            spot = r["place"][chosen[mine]]
            r["limit"][chosen[mine]] = -np.inf
            branch[mine] = spot
            barred[mine] = np.where(r["branch"][mine] == spot, r["barred"][mine], 0) \
                | (1 << (r["lengths"][spot].astype(np.int64) - 1))
            use = np.zeros(len(texts), bool)
            use[mine] = True
            same = r["place"][use[text_of[r["place"]]] & (r["place"] < branch[text_of[r["place"]]])]
            lengths[same] = r["lengths"][same]
            again.append(mine)
        mine = np.concatenate(again)
        spot = branch[mine]
        open_ = np.exp(lattices.scores[node[spot]].astype(float)) * (1 - ((barred[mine, None] >> np.arange(most)) & 1))
        sums = open_.cumsum(1)
        draw = uniform(keys[mine], turn + 1, spot - starts[mine], 2) * sums[:, -1]
        length = np.minimum((sums <= draw[:, None]).sum(1), most - 1 - (open_[:, ::-1] > 0).argmax(1)) + 1
        lengths[spot] = length
        rest = (spot + length)[spot + length < stop[spot]]
        later = live[text_of[unit_start]] & (unit_start > branch[text_of[unit_start]])
        at = np.concatenate([rest, unit_start[later]])

    for rank, r in enumerate(rounds, 1):
        place = np.flatnonzero(r["lengths"])
        ids = lattices.ids[node[place], r["lengths"][place].astype(int) - 1]
        alone = ids < 0
        times = np.where(alone, utf8_length(codes[place]), 1)
        out = np.repeat(ids, times)
        if alone.any():
            size = times[alone]
            many, step = np.repeat(size, size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            code, shift = np.repeat(codes[place[alone]], size), 6 * (many - 1 - step)
            lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[many]
            byte = np.where(step == 0, lead | code >> shift, 0x80 | code >> shift & 0x3F)
            out[out < 0] = np.array(vocabulary.bytes_at)[byte & 0xFF]
        last = np.concatenate([[0], np.cumsum(times)])
        cuts = last[np.searchsorted(place, np.append(starts, n))]
        with np.errstate(over="ignore", divide="ignore"):
            excess = np.exp(r["total"] - best)
            included = np.where(excess < 1e-9, r["total"] - best, np.log(-np.expm1(-excess)))
        for i in np.flatnonzero(r["live"]):
            yield int(i), rank, out[cuts[i]:cuts[i + 1]], float(r["total"][i]), min(0.0, float(included[i]))


def sample_segmentations(docs: DataFrame, k: int = 2, model: str | None = None,
                         chunk: int = 1_000_000) -> DataFrame:
    """``k`` different random segmentations of every whole text, with inclusion scores.

    ``model`` is the path of a SentencePiece model, by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names. The
    draws depend on doc_id and the text only, not on how rows are partitioned.
    Texts are handled in chunks of about ``chunk`` characters.

    Returns doc_id, sample (1 to k), ids, log_probability and log_inclusion.
    A text with fewer segmentations gets fewer rows; a missing or empty text
    has one, without ids. Rows that repeat an id and text repeat their samples;
    a missing id is drawn like 0.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = load_vocabulary(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = None
        for batch in batches:
            ids, texts = batch["doc_id"], [x or "" for x in batch["text"].to_pylist()]
            cuts = [0]
            size = 0
            for i, x in enumerate(texts, 1):
                size += len(x)
                if size > chunk or i == len(texts):
                    cuts.append(i)
                    size = 0
            keys = np.array([(x or 0) & (2**64 - 1) for x in ids.to_pylist()], np.uint64)
            for a, b in zip(cuts, cuts[1:], strict=False):
                common = common or common_lattices(texts[:cuts[:5][-1]], vocabulary)
                found = list(sample(texts[a:b], keys[a:b], k, vocabulary, common))
                ends = np.cumsum([0] + [len(x[2]) for x in found])
                values = np.concatenate([np.zeros(0, np.int32)] + [x[2] for x in found]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([a + x[0] for x in found], pa.int64())),
                     pa.array([x[1] for x in found], pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                     pa.array([x[3] for x in found], pa.float64()),
                     pa.array([x[4] for x in found], pa.float64())],
                    ["doc_id", "sample", "ids", "log_probability", "log_inclusion"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, sample int, ids array<int>, log_probability double, log_inclusion double")


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that was cut into these pieces."""
    return b"".join(map(vocabulary.pieces.__getitem__, ids)).decode("utf-8", "replace")[1:]


def decode_segmentations(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, sample, ids) as doc_id, sample and text."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = load_vocabulary(path)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(x or [], vocabulary) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["sample"], pa.array(texts, pa.string())],
                                             ["doc_id", "sample", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "sample", "ids").mapInArrow(join, f"doc_id {kind}, sample int, text string")
