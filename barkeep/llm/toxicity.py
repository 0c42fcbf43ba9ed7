"""Score texts for toxicity by how well they compress with toxic and ordinary dictionaries.

Two Zstandard dictionaries are built from labelled documents: one of the words
that mark toxic documents, one of the words of ordinary ones. A window slides
over a text word by word and is compressed with each. A window that the toxic
dictionary shortens more speaks for toxicity. Thresholds on the difference turn
a text into counts, and a logistic curve fitted to the labels turns those into
a probability.

Training reads a bounded number of labelled rows; scoring reads every whole
text. Null and empty texts have no windows and get the score of a text without
any sign of toxicity.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.llm.rows import annotate

TOXIC_BYTES, ORDINARY_BYTES = 3000, 12_000
STEMS = (4, 5, 6)
MOST = 9
REMEMBERED = 400_000
# Zstandard leaves the last eight bytes of its input uncompressed and gives up on
# tiny inputs. A lead-in that both dictionaries hold and a tail avoid both.
LEAD, TAIL = b"<0123456789abcdefghijklmnopqrstuvwxyz>", b"~" * 8


def word_set(text: str | None) -> list[str]:
    return (text or "").lower().split()


class Dictionaries:
    """The two trained dictionaries; picklable, so tasks rebuild their own compressors."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.contents = toxic, ordinary

    def differences(self):
        """A function from a word to the bytes the toxic dictionary saves on its window."""
        def compressor(content):
            data = zstandard.ZstdCompressionDict(content + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(
                5, strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=16, hash_log=13, chain_log=13,
                search_log=4, write_content_size=0, write_checksum=0, write_dict_id=0,
                format=zstandard.FORMAT_ZSTD1_MAGICLESS)
            return zstandard.ZstdCompressor(dict_data=data, compression_params=settings).compress

        toxic, ordinary = map(compressor, self.contents)

        class Seen(dict):
            def __missing__(self, word):
                if len(self) > REMEMBERED:
                    self.clear()
                window = LEAD + b" " + word.encode() + b" " + TAIL
                self[word] = value = min(max(len(ordinary(window)) - len(toxic(window)), 0), MOST)
                return value

        return Seen().__getitem__


def train_dictionaries(texts: list[str], toxic: np.ndarray, least: float = 7.0) -> Dictionaries:
    """Dictionaries of whole words, the commonest last, where matches are cheapest.

    A word counts as toxic if one of its beginnings occurs in more toxic than
    ordinary documents by ``least`` standard errors.
    """
    words = [set(word_set(t)) for t in texts]
    in_toxic, in_ordinary = Counter(), Counter()
    for own, label in zip(words, toxic):
        (in_toxic if label else in_ordinary).update({w[:n] for w in own for n in STEMS})
    n1, n0 = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)

    def error(stem):
        a, b = in_toxic[stem], in_ordinary[stem]
        p = (a + b) / (n1 + n0)
        return (a / n1 - b / n0) / max((p * (1 - p) * (1 / n1 + 1 / n0)) ** 0.5, 1e-9)

    marks = {s for s in in_toxic if error(s) > least}
    counts = Counter(), Counter()
    for own, label in zip(words, toxic):
        for word in own:
            if any(word[:n] in marks for n in STEMS) == label:
                counts[0 if label else 1][word] += 1

    def content(count, size):
        chosen = []
        for word, _ in sorted(count.items(), key=lambda c: (-c[1], c[0])):
            chosen.append((" " + word).encode())
            size -= len(chosen[-1])
            if size <= 0:
                break
        return b"".join(reversed(chosen))

    return Dictionaries(content(counts[0], TOXIC_BYTES), content(counts[1], ORDINARY_BYTES))


def features(text: str | None, difference) -> np.ndarray:
    """Windows at each threshold, as logarithms, and the text's length."""
    words = word_set(text)
    found = np.bincount(np.fromiter(map(difference, words), "i8", len(words)), minlength=MOST + 1)
    return np.log1p(np.r_[found[1:], len(words)])


def calibrate(rows: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve, by Newton's method with a small penalty.

    ``stands_for`` says how many labelled documents each row represents.
    """
    counts = stands_for / stands_for.mean() if len(rows) else stands_for
    rows = np.c_[rows, np.ones(len(rows))]
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (counts * (toxic - p)) - 0.5 * weights
        weights += np.linalg.solve((rows.T * (counts * p * (1 - p))) @ rows + 0.5 * np.eye(len(weights)), slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   max_labelled: int = 4000, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a text is toxic.

    At most ``max_labelled`` documents of each label serve for training, chosen
    by a hash; ``learn_from`` is a condition on ``doc_id`` that they must meet.
    The curve weighs them by how common their label is among all such documents.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    if learn_from is not None:
        usable = usable.where(learn_from)
    one = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [one.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
              for k in (0, 1)]
    sizes = {r.toxic: r["count"] for r in one.groupBy("toxic").count().collect()}
    rows = (docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id")
            .select("doc_id", "text", "toxic").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    texts, toxic = [r.text for r in rows], np.array([r.toxic == 1 for r in rows], bool)
    ordinary_for, toxic_for = (max(1.0, sizes.get(k, 0) / max_labelled) for k in (0, 1))
    stands_for = np.where(toxic, toxic_for, ordinary_for)
    # One half trains the dictionaries, the other the curve: on their own words dictionaries look too good.
    half = np.array([xxhash.xxh32_intdigest(t or "") % 2 == 0 for t in texts], bool)
    trial = train_dictionaries([t for t, h in zip(texts, half) if h], toxic[half], 5.0).differences()
    weights = calibrate(np.array([features(t, trial) for t, h in zip(texts, half) if not h]).reshape(-1, MOST + 1),
                        toxic[~half], stands_for[~half])
    dictionaries = train_dictionaries(texts, toxic)

    def make():
        difference = dictionaries.differences()

        def run(batch):
            values = np.array([features(t.as_py(), difference) for t in batch.column("text")])
            return {"score": 1 / (1 + np.exp(-np.clip(values @ weights[:-1] + weights[-1], -30, 30)))}
        return run

    return annotate(docs, "score double", make, drop)
