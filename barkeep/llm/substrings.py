"""Remove every byte that lies in a long string which an earlier document also holds.

Strings of a fixed length are told apart by bucket refinement, as in suffix
sorting by bucket pointers: all positions start in buckets of 8 equal bytes, and
a bucket is refined by the buckets that stand 8, 16 and then 18 bytes later, so
that each step reuses the one before and 50 bytes take three. A bucket's name
is a 64-bit hash of the pair that made it, so all tasks agree on names without a
global sort.

Sending every position through a shuffle would cost many times the input.
Consecutive strings are therefore grouped into runs that share their smallest
16-byte bucket, which depends on their content alone. A run travels as one entry:
its smallest bucket, a name for all its strings, and its place. Runs with equal
names are settled at once; where runs agree on the bucket and on 16 bytes beside it
but not on all strings, and only there, the strings are compared one by one. Entries travel in packed
columns, and each task first settles what its own documents decide, so a string
that is everywhere stays cheap.

Documents are ordered by ``doc_id``, nulls last. Rows that share an id never
remove each other's bytes. Null and empty texts have no bytes.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.llm.rows import parts
from barkeep.session import stage

LENGTH = 50
GRAM = 16
SHARE_BYTES = 12 << 20
PART_BYTES = 4 << 20  # larger parts settle more copies before the shuffle
REPEATED = 1 << 16
LAST = np.iinfo("i8").max


def refine(buckets: np.ndarray, later: int) -> np.ndarray:
    """Names for the pairs of each position's bucket and the one ``later`` bytes on."""
    first, second = buckets[:-later], buckets[later:]
    name = first * np.uint64(0x9E3779B97F4A7C15) + ((second << np.uint64(31)) | (second >> np.uint64(33)))
    name ^= name >> np.uint64(32)
    name *= np.uint64(0xD6E8FEB86659FD93)
    name ^= name >> np.uint64(29)
    return name


def string_names(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket names of the 16-byte and of the 50-byte string at each position."""
    grams = refine(np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)), 8)
    return grams, refine(refine(grams, 16), 18)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def pack(values: np.ndarray) -> bytes:
    """A compressed column; bytes of equal weight stand together, so high zeros vanish."""
    return zstandard.compress(np.ascontiguousarray(values.astype("i8").view("u1").reshape(-1, 8).T).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), "u1").reshape(8, -1).T).view("<i8").ravel()


def _packed(part: np.ndarray, columns: dict[str, np.ndarray], size: int) -> pa.RecordBatch:
    """One row for each part that has entries, with that part's packed columns."""
    order = np.argsort(part, kind="stable")
    counts = np.bincount(part, minlength=size)
    ends = np.cumsum(counts)
    used = np.flatnonzero(counts)
    data = {name: [pack(c[order[ends[p] - counts[p]:ends[p]]]) for p in used] for name, c in columns.items()}
    return pa.RecordBatch.from_pydict({"part": pa.array(used, "i4"), **{n: pa.array(v, "binary") for n, v in data.items()}})


def _spread(doc: np.ndarray, size: int) -> np.ndarray:
    """The part that holds a document's text and results."""
    mixed = doc.astype("u8") * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(size)).astype("i8")


def _tag(data: bytes) -> int:
    """Tells texts apart whose rows share an id."""
    return int.from_bytes(hashlib.blake2b(data, digest_size=2).digest(), "big")


def _sides(grams, least, first, last) -> np.ndarray:
    """A byte each for the 16 bytes before and after a run's smallest bucket.

    Two 50-byte strings with that bucket in common also share one of these
    sides. Where the bucket occurs more than once, ``REPEATED`` is set instead.
    """
    window = np.arange(LENGTH - GRAM + 1)
    left = first + (grams[first[:, None] + window] == least[:, None]).argmax(1)
    right = last + window[-1] - (grams[last[:, None] + window[::-1]] == least[:, None]).argmax(1)
    before, after = (grams[np.clip(left + step, 0, len(grams) - 1)] & np.uint64(255) for step in (-GRAM, GRAM))
    return np.where(left == right, before | after << np.uint64(8), REPEATED).astype("i8")


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, start, strings, smallest bucket, name, sides) of each run in some texts."""
    sizes = np.array([len(t) for t in texts])
    data = b"".join(texts)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, k) for k in ("i8", "i8", "i8", "u8", "u8", "i8"))
    ends = np.cumsum(sizes)
    grams, strings = string_names(data)
    least = smallest(grams, LENGTH - GRAM + 1)
    own = np.repeat(np.arange(len(texts)), sizes)[:len(strings)]
    inside = np.arange(len(strings)) + LENGTH <= ends[own]
    cut = np.r_[True, (least[1:] != least[:-1]) | (own[1:] != own[:-1]) | (inside[1:] != inside[:-1])]
    cuts = np.flatnonzero(cut)
    counts = np.diff(np.r_[cuts, len(strings)])
    place = np.arange(len(strings)) - np.repeat(cuts, counts)
    mixed = strings + place.astype("u8") * np.uint64(0xA0761D6478BD642F)
    mixed *= (mixed >> np.uint64(32)) | np.uint64(1)
    names = np.add.reduceat(mixed, cuts) + counts.astype("u8")
    good = inside[cuts]
    cuts, counts, names = cuts[good], counts[good], names[good]
    text, bucket = own[cuts], least[cuts]
    sides = _sides(grams, bucket, cuts, cuts + counts - 1)
    return text, cuts - (ends - sizes)[text], counts, bucket, names, sides


def _disputed(bucket, side, name, doc) -> np.ndarray:
    """Which runs share bucket and side with a run of another name, in more than one document."""
    order = np.lexsort((name, side, bucket))
    bucket, side, name, doc = bucket[order], side[order], name[order], doc[order]
    new = np.r_[True, (bucket[1:] != bucket[:-1]) | (side[1:] != side[:-1])]
    starts = np.flatnonzero(new)
    several = np.add.reduceat(new | np.r_[True, name[1:] != name[:-1]], starts, dtype="i8") > 1
    shared = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
    result = np.zeros(len(order), bool)
    result[order] = (several & shared)[np.cumsum(new) - 1]
    return result


def settle(bucket, name, doc, sides=None):
    """For runs from some documents: 1 for those in an earlier one, 2 for those that need a closer look."""
    order = np.lexsort((doc, name, bucket))
    own, named, by = bucket[order], name[order], doc[order]
    new = np.r_[True, (own[1:] != own[:-1]) | (named[1:] != named[:-1])]
    earlier = np.zeros(len(order), bool)
    earlier[order] = by > by[new][np.cumsum(new) - 1]
    if sides is None:
        return earlier.astype("i1")
    open_ = _disputed(bucket, np.zeros(len(doc), "i1"), name, doc)
    at = np.flatnonzero(open_)
    if len(at):
        repeated = np.isin(bucket[at], bucket[at][sides[at] == REPEATED])
        args = bucket[at], name[at], doc[at]
        open_[at] = (repeated | _disputed(args[0], sides[at] & 255, *args[1:])
                     | _disputed(args[0], sides[at] >> 8, *args[1:]))
    return np.where(earlier, 1, np.where(open_, 2, 0)).astype("i1")


def _ids(column) -> np.ndarray:
    return column.cast("i8").fill_null(LAST).to_numpy(zero_copy_only=False)


def remove_shared_strings(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the bytes that are left)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size = max(1, math.ceil(total / SHARE_BYTES))
    columns = ("bucket", "name", "sides", "doc", "tag", "start", "count")

    def find_runs(batches):
        for batch in (p for b in batches for p in parts(b, PART_BYTES)):
            texts = [t.as_py().encode() for t in batch.column("text")]
            text, start, count, bucket, name, sides = runs(texts)
            if not len(text):
                continue
            doc = _ids(batch.column("doc_id"))[text]
            tag = np.array([_tag(t) for t in texts])[text]
            # Copies within these documents are settled here; they travel only to their document's part.
            known = settle(bucket, name, doc) == 1
            part = np.where(known, _spread(doc, size), (bucket % np.uint64(size)).astype("i8"))
            yield _packed(part, {"bucket": bucket.view("i8") * ~known, "name": name.view("i8") * ~known,
                                 "sides": sides * ~known, "doc": doc,
                                 "tag": tag, "start": start, "count": np.where(known, -count, count)}, size)

    def compare_runs(key, table):
        data = {c: np.concatenate([unpack(v.as_py()) for v in table[c]]) for c in columns}
        state = np.ones(len(data["doc"]), "i1")
        open_ = data["count"] > 0
        if open_.any():
            state[open_] = settle(*(data[c][open_] for c in ("bucket", "name", "doc", "sides")))
        found = state > 0
        count = np.abs(data["count"][found]) * np.where(state[found] == 2, -1, 1)
        batch = _packed(_spread(data["doc"][found], size), {
            "doc": data["doc"][found], "tag": data["tag"][found], "start": data["start"][found], "count": count}, size)
        return pa.Table.from_batches([batch])

    places = "part int, doc binary, tag binary, start binary, count binary"
    packed = docs.mapInArrow(find_runs, "part int, " + ", ".join(f"{c} binary" for c in columns))
    marks, _ = stage(packed.groupBy("part").applyInArrow(compare_runs, places), "runs")

    def pack_texts(batches):
        for batch in (p for b in batches for p in parts(b, PART_BYTES)):
            yield pa.RecordBatch.from_arrays([
                pa.array(_spread(_ids(batch.column("doc_id")), size), "i4"), batch.column("doc_id"),
                pa.array([zstandard.compress(t.as_py().encode(), 3) for t in batch.column("text")], "binary")],
                names=["part", "doc_id", "text"])

    packed_texts = docs.mapInArrow(pack_texts, "part int, doc_id long, text binary")

    def look_up(table):
        """The marks of each document: {(id, tag): (starts, counts)}."""
        if not table.num_rows:
            return {}
        doc, tag, start, count = (np.concatenate([unpack(v.as_py()) for v in table[c]])
                                  for c in ("doc", "tag", "start", "count"))
        order = np.lexsort((start, tag, doc))
        doc, tag, start, count = doc[order], tag[order], start[order], count[order]
        cuts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])]) if len(doc) else []
        return {(int(doc[a]), int(tag[a])): (start[a:b], count[a:b])
                for a, b in zip(cuts, np.r_[cuts[1:], len(doc)].astype("i8"))} if len(doc) else {}

    def positions(start, count):
        """All positions in some runs."""
        return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())

    def texts_of(table):
        for doc_id, text in zip(table["doc_id"], table["text"]):
            data = zstandard.decompress(text.as_py())
            yield doc_id.as_py(), data, (LAST if doc_id.as_py() is None else doc_id.as_py(), _tag(data))

    def single_strings(key, texts, found):
        marked, rows = look_up(found), []
        for _, data, own in texts_of(texts):
            start, count = marked.get(own, (np.zeros(0, "i8"),) * 2)
            if (count < 0).any():
                at = positions(start[count < 0], -count[count < 0])
                rows.append((string_names(data)[1][at], np.full(len(at), own[0]), np.full(len(at), own[1]), at))
        name, doc, tag, at = (np.concatenate(c) for c in zip(*rows)) if rows else (np.zeros(0, "u8"),) * 4
        return pa.Table.from_batches([_packed((name.astype("u8") % np.uint64(size)).astype("i8"), {
            "name": name.astype("u8").view("i8"), "doc": doc, "tag": tag, "start": at}, size)])

    strings = (packed_texts.groupBy("part").cogroup(marks.groupBy("part"))
               .applyInArrow(single_strings, "part int, name binary, doc binary, tag binary, start binary"))

    def compare_strings(key, table):
        name, doc, tag, start = (np.concatenate([unpack(v.as_py()) for v in table[c]])
                                 for c in ("name", "doc", "tag", "start"))
        found = settle(name, name, doc) == 1 if len(name) else np.zeros(0, bool)
        doc, tag, start = doc[found], tag[found], start[found]
        return pa.Table.from_batches([_packed(_spread(doc, size), {
            "doc": doc, "tag": tag, "start": start, "count": np.ones(len(doc), "i8")}, size)])

    single, _ = stage(strings.groupBy("part").applyInArrow(compare_strings, places), "strings")

    def remove(key, texts, found):
        marked, rows = look_up(found), []
        for doc_id, data, own in texts_of(texts):
            start, count = marked.get(own, (np.zeros(0, "i8"),) * 2)
            start, count = start[count > 0], count[count > 0]
            edges = np.zeros(len(data) + 1, "i8")
            np.add.at(edges, start, 1)
            np.add.at(edges, start + count + LENGTH - 1, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(data, "u1")[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((doc_id, len(data), int(gone.sum()), spans, kept))
        names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
        kinds = ("i8", "i8", "i8", "i8", "binary")
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, zip(*rows) if rows else [()] * 5, kinds)})

    return (packed_texts.groupBy("part").cogroup(marks.union(single).groupBy("part"))
            .applyInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
