"""Find benchmark items in a corpus by latent semantic retrieval.

Texts are cut into overlapping passages of words. A randomised singular value
decomposition of the passages' TF-IDF matrix, summed up over the whole corpus,
gives a latent space; passages whose latent vector has a high cosine with a
benchmark passage are candidates. The longest common subsequence of words with
the item then decides: nearly all of the item is a leak, and a large part of it
is a paraphrase, which counts only if the item's answer is there too. The
answer is the item's last words.

The matrix has a column for each benchmark word that isn't in many documents;
other words can't tell items apart. A leak may drop an item's rarest words and
keep little of its weight. Items that can keep under ``KEPT_WEIGHT`` of it so have a
second search: whichever words a leak drops, it keeps a few of the item's rarest, so places
where a few of those stand close together are candidates too.

Texts are turned into the numbers of their benchmark words once for each block of
the benchmark, and every later step reads those. Blocks have a bounded size, so
what each task holds doesn't grow with the benchmark. Null and empty texts have no
leaks; null and empty items match nothing. Rows equal in id and text are one
document and get the same result.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.llm.rows import parts, text_digest
from barkeep.session import remove_staged, stage

BLOCK_BYTES = 500_000
STEP = 16
RANK = 64
COMMON = 0.1
KEPT_WEIGHT = 0.6
ANCHORS = 3
MARKS = 2048
TABLE_CELLS = 1 << 22
_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


@dataclass
class Item:
    """A benchmark item: the numbers of its words, and for each the bits of its positions."""
    item_id: int
    words: list[int]
    bits: dict[int, int]


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words of all texts together, and where each text ends. Some may be empty."""
    lower = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    _, offsets, data = lower.buffers()
    clean = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION) if data else b"")
    found = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.string(), len(lower), [None, offsets, clean], offset=lower.offset))
    return found.flatten(), np.r_[0, np.cumsum(pc.list_value_length(found).to_numpy(zero_copy_only=False))]


def numbers_of(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Each word's place in the vocabulary; any other word is -1."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)


def make_item(item_id: int, words: list[int]) -> Item:
    bits = {}
    for i, word in enumerate(words):
        bits[word] = bits.get(word, 0) | 1 << i
    return Item(item_id, words, bits)


def common_subsequence(item: Item, words: list[int]) -> int:
    """Length of a longest common subsequence of the item and ``words``."""
    full = (1 << len(item.words)) - 1
    free = full
    for word in words:
        if hit := free & item.bits.get(word, 0):
            free = ((free + hit) | (free - hit)) & full
    return len(item.words) - free.bit_count()


def leaked_share(item: Item, words: list[int], copied: float, paraphrased: float,
                 answer_words: int) -> float | None:
    """The share of the item that ``words`` hold in order, if that makes a leak."""
    share = common_subsequence(item, words) / len(item.words)
    if share >= copied:
        return share
    if share >= paraphrased:
        answer = make_item(item.item_id, item.words[-answer_words:])
        if common_subsequence(answer, words) == len(answer.words):
            return share
    return None


def number_texts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``(doc_id, digest, words)``: each whole text as numbers of benchmark words, others -1."""
    def run(batches):
        for batch in (p for b in batches for p in parts(b)):
            words, ends = words_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"),
                 pa.ListArray.from_arrays(pa.array(ends.astype("i4")), pa.array(numbers_of(words, vocabulary)))],
                names=["doc_id", "digest", "words"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest long, words array<int>"
    return docs.select("doc_id", "text", text_digest().alias("digest")).mapInArrow(run, schema)


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists together, and where each list ends."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0]:offsets[-1]], offsets - offsets[0]


def stretches(ends: np.ndarray) -> np.ndarray:
    """For each word of the lists, the number of its stretch of ``STEP`` words.

    Two stretches in a row make a passage. Numbers skip between lists, so that
    no passage spans two.
    """
    sizes = np.diff(ends)
    room = sizes // STEP + 2
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
    return np.repeat(np.cumsum(room) - room, sizes) + place // STEP


def _sums(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of rows with equal neighbouring keys: (keys, sums, rows in each)."""
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[cuts], np.add.reduceat(rows, cuts, axis=0), np.diff(np.r_[cuts, len(keys)])


def passages(words: np.ndarray, ends: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first stretch, summed rows of ``table``) for each passage that holds known words."""
    known = np.flatnonzero(words >= 0)
    if not len(known):
        return known, np.zeros((0, table.shape[1]), table.dtype)
    at, sums, _ = _sums(table[words[known]], stretches(ends)[known])
    joined = sums.copy()
    follows = np.flatnonzero(at[1:] == at[:-1] + 1)
    joined[follows] += sums[follows + 1]
    return at, joined


def document_frequencies(numbered: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """How many documents hold each word, and the number of documents."""
    def count(batches):
        found = np.zeros(size + 1, "i8")
        for batch in (p for b in batches for p in parts(b)):
            words, ends = _lists(batch.column(0))
            found[size] += batch.num_rows
            rows = max(1, TABLE_CELLS // size)
            for start in range(0, batch.num_rows, rows):
                cuts = ends[start:start + rows + 1]
                own, part = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)), words[cuts[0]:cuts[-1]]
                held = np.zeros((len(cuts) - 1, size), bool)
                held[own[part >= 0], part[part >= 0]] = True
                found[:size] += held.sum(0)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"word": seen.astype("i4"), "n": found[seen]})

    rows = (numbered.select("words").mapInArrow(count, "word int, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    found = np.zeros(size + 1, "i8")
    for row in rows:
        found[row.word] = row.n
    return found[:size], int(found[size])


def latent_basis(numbered: DataFrame, items: list[Item], idf: np.ndarray,
                 rank: int = RANK, seed: int = 5) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF passages, one row per word.

    Each task multiplies its passages A with a random matrix R and back, A'AR;
    the sum over tasks gives the singular vectors by Nystrom's formula. The
    benchmark's own passages get as much weight as the corpus, so that the
    space holds them whatever the corpus is about.
    """
    size = len(idf)
    rank = min(rank, int((idf > 0).sum()))
    random = np.random.default_rng(seed).standard_normal((size, rank)).astype("f4")
    random[idf == 0] = 0
    weighted = random * idf[:, None]

    def sketch(lists):
        total, mass = np.zeros((size, rank)), 0.0
        for words, ends in lists:
            known = np.flatnonzero((words >= 0) & (idf[words] > 0))
            if not len(known):
                continue
            own = words[known]
            _, rows, counts = _sums(weighted[own], stretches(ends)[known])
            order = np.argsort(own, kind="stable")
            which, sums, _ = _sums(rows[np.repeat(np.arange(len(rows)), counts)[order]], own[order])
            total[which] += sums * idf[which, None]
            mass += float((idf[own] ** 2).sum())
        return total, mass

    def run(batches):
        total, mass = sketch(_lists(p.column(0)) for b in batches for p in parts(b))
        seen = np.flatnonzero(total.any(1))
        rows = np.r_[np.c_[total[seen], np.zeros(len(seen))], [[0.0] * rank + [mass]]]
        yield pa.RecordBatch.from_pydict({"word": np.r_[seen, size].astype("i4"), "row": list(rows)})

    summed = (numbered.select("words").mapInArrow(run, "word int, row array<double>")
              .groupBy("word").agg(vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row"))
              .collect())
    corpus, mass = np.zeros((size, rank)), 1.0
    for row in summed:
        if row.word == size:
            mass = max(row.row[-1], 1.0)
        else:
            corpus[row.word] = row.row[:-1]
    own, own_mass = sketch((np.array(i.words), np.array([0, len(i.words)])) for i in items)
    product = corpus / mass + own / max(own_mass, 1.0) + 1e-6 * random
    core = random.T.astype("f8") @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max() * 1e-9
    left, _, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return left.astype("f4")


def shared_words(marks: np.ndarray, owners: np.ndarray, words: np.ndarray, begins: np.ndarray,
                 ends: np.ndarray) -> np.ndarray:
    """At most how many words of each span ``begins:ends`` its item can share.

    ``marks`` has a row for each item with the hashed words it holds, so the
    number is never too low.
    """
    hashed = np.where(words >= 0, words % MARKS, MARKS)
    sizes, found = ends - begins, np.zeros(len(begins), "i8")
    upto = np.r_[0, np.cumsum(sizes)]
    start = 0
    while start < len(begins):
        stop = max(start + 1, int(np.searchsorted(upto, upto[start] + TABLE_CELLS // 8, "right")) - 1)
        own, size = slice(start, stop), sizes[start:stop]
        at = np.repeat(begins[own] - upto[own], size) + np.arange(upto[start], upto[stop])
        found[own] = np.add.reduceat(marks[np.repeat(owners[own], size), hashed[at]], upto[own] - upto[start],
                                     dtype="i8")
        start = stop
    return found


class Anchors:
    """Each item's rarest words, a few of which stand in every leak of it.

    A leak holds ``least`` of an item's words, so it misses at most the rest. Of
    that many words and ``ANCHORS`` more, it holds ``ANCHORS``.
    """

    def __init__(self, items: list[Item], numbers: list[int], frequency: np.ndarray, least: float) -> None:
        pairs, self.wanted, self.reach = [], np.zeros(len(items), "i8"), np.zeros(len(items), "i8")
        for number in numbers:
            words = sorted(items[number].words, key=lambda w: (frequency[w], w))
            held = math.ceil(least * len(words) - 1e-6)
            self.wanted[number], self.reach[number] = min(ANCHORS, held), len(words) + 2 * STEP
            pairs += [(word, number) for word in set(words[:len(words) - held + self.wanted[number]])]
        table = np.array(sorted(pairs), "i8").reshape(-1, 2)
        self.owners = table[:, 1]
        # Where each word's owners begin; the last word stands for unknown ones.
        self.first = np.searchsorted(table[:, 0], np.arange(len(frequency) + 2))

    def find(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(place, item)`` wherever as many of an item's anchors follow as each leak has."""
        known = np.flatnonzero(words >= 0)
        sizes = self.first[words[known] + 1] - self.first[words[known]]
        known, sizes = known[sizes > 0], sizes[sizes > 0]
        upto = np.cumsum(sizes)
        place = np.repeat(known, sizes)
        owner = self.owners[np.repeat(self.first[words[known]] - upto + sizes, sizes) + np.arange(len(place))]
        order = np.argsort(owner, kind="stable")
        place, owner = place[order], owner[order]
        text, found = np.searchsorted(ends, place, "right"), np.zeros(len(place), bool)
        for wanted in range(1, ANCHORS + 1):
            here = np.arange(max(len(place) - wanted + 1, 0))
            last = here + wanted - 1
            found[here] |= ((self.wanted[owner[here]] == wanted) & (owner[here] == owner[last])
                            & (text[here] == text[last]) & (place[last] - place[here] <= self.reach[owner[here]]))
        return place[found], owner[found]


def least_kept(item: Item, idf: np.ndarray, least: float) -> float:
    """The share of an item's weight that a leak keeps at least, as the length of its vector."""
    weights = np.sort(idf[item.words].astype("f8") ** 2)
    return math.sqrt(weights[:math.ceil(least * len(weights) - 1e-6)].sum() / max(weights.sum(), 1e-9))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.4, copied: float = 0.8,
               paraphrased: float = 0.6, answer_words: int = 3) -> DataFrame:
    """``(doc_id, digest, item_id, share)``: each benchmark item that a document holds."""
    benchmark = benchmark.where("item_id is not null and length(trim(text)) > 0").select("item_id", "text")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(_search(docs, [r.item_id for r in rows], pa.array([r.text for r in rows], pa.string()),
                             least_cosine, copied, paraphrased, answer_words))
    return reduce(DataFrame.union, found).groupBy("doc_id", "digest", "item_id").agg(F.max("share").alias("share"))


def _search(docs, ids, texts, least_cosine, copied, paraphrased, answer_words):
    words, ends = words_of(texts)
    vocabulary = pa.array(sorted(set(words.to_pylist()) - {""}), pa.string())
    numbers = np.split(numbers_of(words, vocabulary), ends[1:-1])
    items = [make_item(i, n[n >= 0].tolist()) for i, n in zip(ids, numbers) if (n >= 0).any()]
    numbered, path = stage(number_texts(docs, vocabulary), "numbered-texts")
    if items:
        frequency, n = document_frequencies(numbered, len(vocabulary))
        idf = (np.log((1 + n) / (1 + frequency)) + 1).astype("f4")
        common = frequency > max(COMMON * n, 5)
        if not common.all():
            idf[common] = 0
        table = latent_basis(numbered, items, idf) * idf[:, None]
        own = [passages(np.array(i.words), np.array([0, len(i.words)]), table)[1] for i in items]
        owner = np.repeat(np.arange(len(items)), [len(o) for o in own])
        queries = np.concatenate(own)
        weights = np.maximum(np.linalg.norm(queries, axis=1), 1e-9)
        queries = (queries / weights[:, None]).T.copy()
        # Last, for -1: words that don't tell items apart are as good as unknown in a passage.
        rare = np.r_[np.where(idf > 0, np.arange(len(idf)), -1), -1]
        reach = np.array([len(i.words) for i in items])
        marks = np.zeros((len(items), MARKS + 1), bool)
        for number, item in enumerate(items):
            marks[number, np.array(item.words) % MARKS] = True
        least = min(copied, paraphrased)
        anchors = Anchors(items, [i for i, item in enumerate(items) if least_kept(item, idf, least) < KEPT_WEIGHT],
                          frequency, least)

    def leaks(words, ends):
        at, vectors = passages(rare[words], ends, table)
        # Near in direction, and with enough of the item's own weight to hold a large part of it.
        found = [np.zeros((2, 0), "i8")]
        rows = max(1, TABLE_CELLS // len(weights))
        for start in range(0, len(vectors), rows):
            part = vectors[start:start + rows]
            cosines = part @ queries
            passage, query = np.nonzero(cosines >= least_cosine * weights)
            near = cosines[passage, query] >= least_cosine * np.linalg.norm(part, axis=1)[passage]
            found.append(np.array([at[passage[near] + start], owner[query[near]]]))
        places, owned = anchors.find(words, ends)
        found.append(np.unique(np.array([stretches(ends)[places], owned]), axis=1))
        at, owners = np.concatenate(found, axis=1)
        room = np.diff(ends) // STEP + 2
        begins = np.cumsum(room) - room
        doc = np.searchsorted(begins, at, "right") - 1
        start = ends[doc] + (at - begins[doc]) * STEP
        low = np.maximum(ends[doc], start - reach[owners])
        high = np.minimum(ends[doc + 1], start + 2 * STEP + reach[owners])
        enough = shared_words(marks, owners, words, low, high) >= least * reach[owners] - 1e-6
        seen = set()
        for own, number, first, last in zip(*(c[enough].tolist() for c in (doc, owners, low, high))):
            if (own, number) in seen:
                continue
            span = words[first:last]
            if share := leaked_share(items[number], span[span >= 0].tolist(), copied, paraphrased, answer_words):
                seen.add((own, number))
                yield own, items[number].item_id, share

    def run(batches):
        for batch in (p for b in batches for p in parts(b)):
            found = list(leaks(*_lists(batch.column("words")))) if items else []
            which, ids, shares = zip(*found) if found else ((), (), ())
            rows = batch.select(["doc_id", "digest"]).take(pa.array(which, "i4"))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, "i8"), pa.array(shares, "f8")],
                                             names=["doc_id", "digest", "item_id", "share"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    leaked, _ = stage(numbered.mapInArrow(run, f"doc_id {kind}, digest long, item_id long, share double"), "leaks")
    remove_staged(docs.sparkSession, path)
    return leaked


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark).select("doc_id", "digest").distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["doc_id"])
                     & (text_digest(docs["text"]) == leaked["digest"]), "left_anti")
