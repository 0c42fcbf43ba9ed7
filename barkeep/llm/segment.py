"""Sample segmentations of texts into vocabulary pieces, and decode them again.

A text's lattice holds every way to write it with the pieces of a
SentencePiece vocabulary. Segmentations are drawn without replacement by the
Gumbel top-k trick: each has its log probability plus Gumbel noise, and the k
largest win. An A* search finds them without listing the others. Its agenda
holds sets of segmentations that share a beginning, with the largest perturbed
value in each set; the largest set is taken, one member is completed, and the
rest goes back. The noise depends on the row's key only, so a rerun draws the
same segmentations.

No piece spans two words, so the lattice of a word is built once and reused.
Characters without a piece are written as bytes, so decoding gives back exactly
the text. Null and empty texts have one segmentation, without pieces.
"""

from __future__ import annotations

import re
from math import log

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

from barkeep.llm.rows import annotate

SPACED = re.compile(r"\n[^ \n]*| +[^ \n]*")
EDGE_LIMIT = 2_000_000
NEW_WORDS = 15_000
END = -1


class Vocabulary:
    """Pieces as plain text with their log probabilities, and each id's bytes."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.decoded = [b"" if model.is_control(i) or model.is_unknown(i)
                        else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                        else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.byte_ids = {self.decoded[i][0]: i for i in ids if model.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the vocabulary has no byte pieces, so it can't encode every text")
        own = [i for i in ids if self.decoded[i] and not model.is_byte(i)]
        scores = np.array([model.get_score(i) for i in own])
        if (scores == np.round(scores)).all():
            # Merge ranks, not log probabilities: by Zipf's law these fall as the logarithm of the rank.
            ranks = np.where(scores < -len(ids), len(ids), -scores)
            scores = -np.log(ranks + 10)
            scores -= np.log(np.exp(scores).sum())
        self.pieces = {self.decoded[i].decode(): (i, float(s)) for i, s in zip(own, scores)}
        self._index()

    def _index(self):
        """Lay the pieces out as a trie: sorted (state, character) keys with the state each leads to."""
        states, steps = {"": 0}, []
        for piece in sorted(self.pieces):
            for n in range(1, len(piece) + 1):
                if piece[:n] not in states:
                    states[piece[:n]] = len(states)
                    steps.append((states[piece[:n - 1]] << 21 | ord(piece[n - 1]), states[piece[:n]]))
        steps.sort()
        self.keys, self.to = (np.array(c, "i8") for c in zip(*steps))
        self.piece, self.score = np.full(len(states), -1, "i4"), np.zeros(len(states))
        for piece, (number, score) in self.pieces.items():
            self.piece[states[piece]], self.score[states[piece]] = number, score

    def decode(self, ids) -> str:
        return b"".join([self.decoded[i] for i in ids])[1:].decode()


def words_of(text: str) -> list[str]:
    """A text in words that no piece spans, each without its first space.

    A word that begins a line starts with the line break instead.
    """
    if not text:
        return []
    cut = text.replace("\n", " \n")
    if "  " not in cut and cut[0] != " ":
        return cut.split(" ")
    return [w if w[0] == "\n" else w[1:] for w in SPACED.findall(" " + text)]


class Words(dict):
    """First nodes by word; a new word is noted and gets a place of its own below zero."""

    def __init__(self):
        self.new = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = place = -len(self.new)
        return place


class Lattices:
    """The lattices of the words met so far: a node for each character, and a table of edges.

    A node's edges stand together, longest piece first: ``upto`` is their
    cumulative probability, ``chance`` their own, ``piece`` the piece's id
    (or minus one minus the code point of a character that is written as
    bytes) and ``to`` the next node.
    """

    FIELDS = (("upto", "f4"), ("chance", "f8"), ("piece", "i4"), ("to", "i4"))

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # The state that each ASCII character leads to; others are looked up by key.
        self.by_character = np.full((len(vocabulary.piece), 128), -1, "i4")
        own = vocabulary.keys & 0x1FFFFF
        plain = own < 127
        self.by_character[vocabulary.keys[plain] >> 21, own[plain]] = vocabulary.to[plain]
        self.clear()

    def clear(self):
        self.starts, self.first = Words(), np.zeros(1, "i8")
        for name, kind in self.FIELDS:
            setattr(self, name, np.zeros(0, kind))

    def build(self, words: list[str], base: int):
        """The lattices of new words, their first node numbered ``base``.

        Returns the number of edges up to each node's last, and the table's columns.
        """
        units = [w if w[:1] == "\n" else " " + w for w in words]
        sizes = np.array([len(u) for u in units])
        text = np.frombuffer("".join(units).encode("utf-32-le"), "<u4").astype("i8")
        ends, n = np.cumsum(sizes), len(text)
        left = np.repeat(ends, sizes) - np.arange(n)
        found, counts = self._pieces_at(text, left), np.zeros(n, "i8")
        for places, _ in found:
            counts[places] += 1
        bare = np.flatnonzero(counts == 0)
        counts[bare] = 1

        # Nodes are numbered by their distance from the word's end, so that those behind come first.
        order = np.argsort(left.astype("u2") if len(left) and left.max() < 1 << 16 else left, kind="stable")
        rank = np.empty(n + 1, "i8")
        rank[order] = np.arange(n)
        counts = counts[order]
        last = np.cumsum(counts)
        free = (last - counts)[rank[:-1]]
        piece, score = np.empty(int(last[-1]), "i4"), np.full(int(last[-1]), -12.0)
        target = np.empty(len(piece), "i8")
        vocabulary = self.vocabulary
        for length in range(len(found), 0, -1):  # longer pieces are mostly likelier
            places, state = found[length - 1]
            slots = free[places]
            free[places] += 1
            piece[slots], score[slots] = vocabulary.piece[state], vocabulary.score[state]
            target[slots] = np.where(left[places] == length, n, rank[places + length])
        piece[free[bare]] = -1 - text[bare]
        target[free[bare]] = np.where(left[bare] == 1, n, rank[bare + 1])

        total, value = np.zeros(n + 1), np.empty(len(piece))
        steps = np.r_[0, np.cumsum(np.bincount(left)[1:])]
        starts = np.r_[0, last]
        for begin, end in zip(steps[:-1], steps[1:]):
            low, high = starts[begin], starts[end]
            scores, cuts = score[low:high] + total[target[low:high]], starts[begin:end] - low
            top = np.maximum.reduceat(scores, cuts)
            sums = np.add.reduceat(np.exp(scores - np.repeat(top, counts[begin:end])), cuts)
            total[begin:end] = top + np.log(sums)
            value[low:high] = scores
        chance = np.exp(value - np.repeat(total[:-1], counts))
        sums = np.cumsum(chance)
        upto = sums - np.repeat(np.r_[0, sums[last[:-1] - 1]], counts)
        upto[last - 1] = 1.0
        chance[(last - 1)[counts == 1]] = 1.0
        self.starts.update(zip(words, (base + rank[ends - sizes]).tolist()))
        columns = (upto, chance, piece, np.where(target == n, END, target + base))
        return last, [c.astype(kind) for c, (_, kind) in zip(columns, self.FIELDS)]

    def _pieces_at(self, text: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1, the places where a piece of that length begins, and its state."""
        vocabulary, found, depth = self.vocabulary, [], 0
        at, state = np.arange(len(text)), np.zeros(len(text), "i8")
        while len(at):
            character = text[at + depth]
            following = self.by_character[state, np.minimum(character, 127)]
            wide = np.flatnonzero(character > 126)
            if len(wide):
                key = state[wide] << 21 | character[wide]
                hit = np.minimum(np.searchsorted(vocabulary.keys, key), len(vocabulary.keys) - 1)
                following[wide] = np.where(vocabulary.keys[hit] == key, vocabulary.to[hit], -1)
            known = np.flatnonzero(following >= 0)
            at, state, depth = at[known], following[known], depth + 1
            own = vocabulary.piece[state] >= 0
            found.append((at[own], state[own]))
            on = left[at] > depth
            at, state = at[on], state[on].astype("i8")
        return found

    def extend(self, words: list[str]) -> None:
        """Add new words to the table, a bounded number at a time."""
        base, edges, firsts, blocks = len(self.first) - 1, len(self.upto), [self.first], []
        for start in range(0, len(words), NEW_WORDS):
            last, block = self.build(words[start:start + NEW_WORDS], base)
            firsts.append(edges + last)
            blocks.append(block)
            base, edges = base + len(last), edges + int(last[-1])
        self.first = np.concatenate(firsts)
        for i, (name, _) in enumerate(self.FIELDS):
            setattr(self, name, np.concatenate([getattr(self, name), *(b[i] for b in blocks)]))

    def nodes(self, texts: list[str]) -> list[np.ndarray]:
        """The first node of each word of each text."""
        get, found = self.starts.__getitem__, []
        for text in texts:
            words = words_of(text)
            found.append(np.fromiter(map(get, words), "i8", len(words)))
        if new := self.starts.new:
            self.starts.new = []
            self.extend(new)
            placed = np.array([get(w) for w in new])
            for nodes in found:
                unknown = nodes < 0
                nodes[unknown] = placed[-1 - nodes[unknown]]
        return found


def uniform(keys: np.ndarray, step: int) -> np.ndarray:
    """Random numbers from 0 to below 1, each a function of its key and the step."""
    x = keys + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype("f8") * 2.0**-53


def complete(lattices: Lattices, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw a path from each node to its word's end.

    Returns the edges of all paths in order, and the number for each node.
    """
    index, steps, at, lengths = np.arange(len(nodes)), [], nodes, np.zeros(len(nodes), "i8")
    while len(index):
        chosen, edges = uniform(keys[index], len(steps)), lattices.first[at]
        over = np.flatnonzero(chosen >= lattices.upto[edges])
        while len(over):
            edges[over] += 1
            over = over[chosen[over] >= lattices.upto[edges[over]]]
        steps.append((index, edges))
        lengths[index] += 1
        at = lattices.to[edges]
        index, at = index[at != END], at[at != END]
    offsets = np.cumsum(lengths) - lengths
    path = np.empty(int(lengths.sum()), "i8")
    for step, (index, edges) in enumerate(steps):
        path[offsets[index] + step] = edges
    return path, lengths


class Agenda:
    """The search state of one text.

    Each drawn path comes with the set of segmentations that leave it after
    its own branching place, less those taken out since. A set has the place's
    log probability, its members' share of it, and their largest perturbed value.
    """

    NEGLIGIBLE = 45.0  # a share of e**-45 is lost in double precision

    def __init__(self, key: int):
        self.random = np.random.Generator(np.random.SFC64(key))
        self.paths, self.value = [], -log(-log(self.random.uniform(1e-12, 1)))
        self.log_probability = []

    def _below(self, place: float, share: float) -> float:
        """Largest perturbed value of a set, given that it is under the last one taken."""
        if share < 1e-13:
            return -np.inf
        noise = log(-log(self.random.uniform(1e-300, 1)))
        return -float(np.logaddexp(-self.value, noise - place - log(share)))

    def push(self, path: np.ndarray, lattices: Lattices, branch: int) -> None:
        """Add a drawn path, and the set of segmentations that leave it after ``branch``."""
        chance = lattices.chance[path]
        upto = np.cumsum(np.log(chance))
        place = float(upto[branch]) if branch >= 0 else 0.0
        self.log_probability.append(float(upto[-1]) if len(upto) else 0.0)
        end = int(np.searchsorted(-upto, self.NEGLIGIBLE - place, "right")) + 1
        chance = chance[branch + 1:end]
        shares = np.exp(np.r_[place, upto[branch + 1:end]][:len(chance)] - place) * (1 - chance)
        self.paths.append([self._below(place, float(shares.sum())), path, branch, place, shares, {}])

    def largest(self) -> float:
        return max(p[0] for p in self.paths)

    def pop(self, lattices: Lattices) -> tuple[np.ndarray, int] | None:
        """Take the largest set; returns the beginning of its winner's path and the branching place."""
        entry = max(self.paths, key=lambda p: p[0])
        self.value, path, branch, place, shares, taken = entry
        if self.value == -np.inf:
            return None
        step = min(int(np.searchsorted(np.cumsum(shares), self.random.random() * shares.sum(), "right")),
                   int(np.flatnonzero(shares)[-1]))
        t = branch + 1 + step
        low = int(np.searchsorted(lattices.first, path[t], "right")) - 1
        low, high = lattices.first[low], lattices.first[low + 1]
        weights = lattices.chance[low:high].copy()
        gone = taken.setdefault(t, [int(path[t])])
        weights[np.array(gone) - low] = 0
        choice = int(np.searchsorted(np.cumsum(weights), self.random.random() * weights.sum(), "right"))
        gone.append(int(low + choice))
        left = (weights.sum() - weights[choice]) / weights.sum() if (weights > 0).sum() > 1 else 0
        shares[step] *= left
        entry[0] = self._below(place, float(shares.sum()))
        return np.append(path[:t], low + choice), t


def sample(texts: list[str], keys: list[int], lattices: Lattices, k: int):
    """For each text, up to ``k`` segmentations: (piece ids, log probabilities, inclusion scores)."""
    if len(lattices.upto) > EDGE_LIMIT:
        lattices.clear()
    nodes = lattices.nodes(texts)
    agendas = [Agenda(key) for key in keys]
    row_keys = np.array(keys, "u8")
    begun = [(np.zeros(0, "i8"), -1, n) for n in nodes]
    for draw in range(k):
        open_ = [i for i, b in enumerate(begun) if b is not None]
        if not open_:
            break
        counts = np.array([len(begun[i][2]) for i in open_])
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        seeds = (np.repeat(row_keys[open_], counts) + place.astype("u8") * np.uint64(0xA0761D6478BD642F)
                 + np.uint64((draw + 1) * 0xD6E8FEB86659FD93 % 2**64))
        path, lengths = complete(lattices, np.concatenate([begun[i][2] for i in open_]), seeds)
        ends = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts)]]
        for i, low, high in zip(open_, ends[:-1], ends[1:]):
            start, branch, _ = begun[i]
            whole = np.concatenate([start, path[low:high]])
            agendas[i].push(whole, lattices, branch)
            if draw + 1 < k:
                begun[i] = _branch(agendas[i], lattices, nodes[i])
    results = []
    for agenda in agendas:
        limit = agenda.largest()
        inclusion = [1.0 if limit == -np.inf else -float(np.expm1(-np.exp(min(p - limit, 50))))
                     for p in agenda.log_probability]
        results.append(([_ids(lattices, p[1]) for p in agenda.paths], agenda.log_probability, inclusion))
    return results


def _branch(agenda: Agenda, lattices: Lattices, nodes: np.ndarray):
    """(beginning, branching place, nodes still to complete) of the next segmentation, if there is one."""
    if (taken := agenda.pop(lattices)) is None:
        return None
    start, branch = taken
    following = lattices.to[start]
    rest = nodes[int((following == END).sum()):]
    if following[-1] != END:
        rest = np.r_[following[-1], rest[1:]]
    return start, branch, rest


def _ids(lattices: Lattices, path: np.ndarray) -> np.ndarray:
    """The piece ids along a path, with characters that have no piece as bytes."""
    ids = lattices.piece[path]
    bare = np.flatnonzero(ids < 0)
    if not len(bare):
        return ids
    codes, byte_ids = (-1 - ids[bare]), lattices.vocabulary.byte_ids
    ids[bare] = [byte_ids[chr(c).encode()[0]] for c in codes.tolist()]
    wide = np.flatnonzero(codes > 127)
    more = [(place + 1, byte_ids[b]) for place, c in zip(bare[wide].tolist(), codes[wide].tolist())
            for b in chr(c).encode()[1:]]
    return np.insert(ids, *map(list, zip(*more))).astype("i4") if more else ids


def _lists(values: list, kind: pa.DataType) -> pa.Array:
    """An Arrow list array over a list of arrays."""
    offsets = np.cumsum([0, *map(len, values)]).astype("i4")
    flat = np.concatenate(values) if values else []
    return pa.ListArray.from_arrays(pa.array(offsets), flat if isinstance(flat, pa.Array) else pa.array(flat, kind))


def encode(docs: DataFrame, model_path: str, samples: int = 2, seed: int = 11,
           drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``samples`` distinct segmentations of each whole text.

    Adds ``pieces`` (one list of ids for each segmentation), ``log_probability``
    and ``inclusion`` (the chance that the segmentation is among those drawn),
    and ``lossless``: each decodes to the text. Short texts may have fewer.
    """
    vocabulary = Vocabulary(model_path)

    def make():
        lattices = Lattices(vocabulary)

        def run(batch):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            keys = [xxhash.xxh64_intdigest(f"{i}", seed) for i in batch.column("doc_id").to_pylist()]
            drawn = sample(texts, keys, lattices, samples)
            inner = _lists([p for paths, _, _ in drawn for p in paths], pa.int32())
            outer = np.cumsum([0, *(len(d[0]) for d in drawn)]).astype("i4")
            return {"pieces": pa.ListArray.from_arrays(pa.array(outer), inner),
                    "log_probability": [d[1] for d in drawn], "inclusion": [d[2] for d in drawn],
                    "lossless": [all(vocabulary.decode(p.tolist()) == t for p in d[0])
                                 for t, d in zip(texts, drawn)]}
        return run

    return annotate(docs, "pieces array<array<int>>, log_probability array<double>, "
                          "inclusion array<double>, lossless boolean", make, drop)


def decode(encoded: DataFrame, model_path: str, column: str = "pieces") -> DataFrame:
    """``encoded`` with ``decoded``: the text that the first segmentation writes."""
    vocabulary = Vocabulary(model_path)

    def make():
        return lambda batch: {"decoded": [None if not p else vocabulary.decode(p[0])
                                          for p in batch.column(column).to_pylist()]}

    return annotate(encoded, "decoded string", make)
