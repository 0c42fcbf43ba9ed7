"""Find credentials in whole texts, by pattern and by entropy.

Patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Beyond these, a window slides over every long run of one
character class; the Shannon entropy of its characters is kept up to date from
the counts of the character that enters and the one that leaves. Runs whose
entropy reaches the class's threshold are reported, unless the allow-list
matches them. Everything runs as DataFrame expressions inside one scan.

Positions are code points from 0, ends exclusive. Null and empty texts hold
nothing. Repeated rows get equal results.
"""

from __future__ import annotations

from functools import reduce
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LENGTH = 8
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Character class: (its characters, least entropy in bits, characters of which a run must have one each).
CLASSES = {
    "hex digits": ("0123456789abcdef", 3.0, ("[a-f]", "[0-9]")),
    "base 64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.8, ("[0-9]", "[A-Z]", "[a-z]")),
    "upper-case hex digits": ("0123456789ABCDEF", 3.0, ("[A-F]", "[0-9]")),
    "lower-case letters and digits": ("abcdefghijklmnopqrstuvwxyz0123456789", 3.4, ("[a-z]", "[0-9]")),
    "upper-case letters and digits": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 3.4, ("[A-Z]", "[0-9]")),
}
# Runs that look random but are no secrets: placeholders, and paths of plain words.
ALLOWED = r"(?i)example|sample|placeholder|changeme|^(/?[a-z]++)++$"

_SPANS = "array<struct<start:int,rank:int,end:int,hit:string>>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Spans of the leftmost non-overlapping matches, from the lengths of matches and gaps."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                        end.alias("end"), part["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.when(
            part["hit"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
            .cast(_SPANS).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")),
                       step, lambda state: state["spans"])


def high_entropy(run: Column, characters: str, least: float) -> Column:
    """Whether some window of the run has at least that entropy."""
    weights = F.array(*(F.lit(n * log2(n) if n else 0.0) for n in range(WINDOW + 2)))
    numbers = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(characters), c) - 1)
    moves = F.arrays_zip(numbers.alias("enters"),
                         F.concat(F.array_repeat(F.lit(-1), WINDOW), numbers).alias("leaves"))
    counts = F.array(*(F.lit(0) for _ in characters))

    def step(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"], move["leaves"]
        n_in = F.get(state["counts"], enters)
        n_out = F.get(state["counts"], leaves)
        gain = F.when(enters == leaves, 0.0).otherwise(
            F.get(weights, n_in + 1) - F.get(weights, n_in)
            + F.coalesce(F.get(weights, n_out - 1) - F.get(weights, n_out), F.lit(0.0)))
        total = state["total"] + gain
        return F.when(enters.isNull(), state).otherwise(F.struct(
            F.transform(state["counts"], lambda n, i: n + (i == enters).cast("int")
                        - (i == leaves).cast("int")).alias("counts"),
            total.alias("total"), (state["length"] + 1).alias("length"),
            F.when(state["length"] + 1 >= WINDOW, F.least(state["lowest"], total))
            .otherwise(state["lowest"]).alias("lowest")))

    start = F.struct(counts.alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("length"),
                     F.lit(float("inf")).alias("lowest"))
    return F.aggregate(moves, start, step, lambda state: F.lit(log2(WINDOW)) - state["lowest"] / WINDOW >= least)


def _random_runs(text: Column, characters: str, least: float, also: tuple[str, ...]) -> Column:
    escaped = characters.replace("/", r"\/").replace("+", r"\+")
    run = rf"(?<![{escaped}])[{escaped}]{{{WINDOW},}}+(?![A-Za-z0-9])"
    # One search for each kind of character keeps the time in proportion to the run.
    return F.filter(matches(text, run, "entropy"), lambda s: reduce(and_, (s["hit"].rlike(c) for c in also))
                    & ~s["hit"].rlike(ALLOWED) & high_entropy(s["hit"], characters, least))


def find_secrets(docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``secrets``: sorted ``(start, rank, end, hit)``, ``rank`` the place in ``KINDS``.

    Runs found by entropy alone are those that no pattern's match overlaps and
    that are no part of a longer such run.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(matches(text, ASSIGN, "assign"),
                        lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 2)) >= ASSIGN_LENGTH)
    found = docs.drop("secrets").select("*", F.concat(
        assigned, matches(text, ACCESS, "access"), matches(text, HEX, "hex")).alias("_known"), F.concat(
        *(_random_runs(text, *c) for c in CLASSES.values())).alias("_random"))
    # Both lists travel as columns of one array, so that neither is computed again for each element.
    fresh = F.filter("_random", lambda r: ~F.exists(
        "_known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])) & ~F.exists(
        "_random", lambda k: (k["start"] <= r["start"]) & (r["end"] <= k["end"])
        & (k["end"] - k["start"] > r["end"] - r["start"])))
    merged = F.when(F.size("_random") > 0, F.concat("_known", fresh)).otherwise(F.col("_known"))
    return found.withColumn("secrets", F.array_sort(F.array_distinct(merged))).drop("_known", "_random", *drop)


def describe(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
