"""Find credentials in texts: known forms by pattern, others by a battery of randomness tests.

Known forms are assignments to a secret-like name, access keys and long
hexadecimal strings. Beyond them, every unbroken run of key-like characters is
tested for randomness:

* the encoding is inferred from the characters that occur (decimal,
  hexadecimal, base 32, base 64 or its URL form);
* three tests ask whether the symbols look drawn evenly and independently from
  that alphabet: chi-squared uniformity, runs above and below the middle
  symbol, and lag-one serial correlation. Their deviations are summed.

Short ordinary strings pass such tests by chance, long ones never do, so the
sum is judged against ordinary strings of the same encoding and length. These
are simulated from the character transitions of all texts scanned, which gives
each run a p-value for being ordinary text. The Benjamini-Hochberg rule, applied
within each encoding and length class, then keeps the share of false findings
among reported runs below ``false_share``.

Texts are read twice and never shuffled: once for the transitions, a table of
fixed size, and once for spans. Only spans are kept in between.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.session import checkpoint_root

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
KINDS = ("assign", "access", "hex", "random")

#: Symbols of base 64 in value order; its URL form writes the last two as - and _.
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
ENCODINGS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": BASE64,
}
SIZES = [len(alphabet) for alphabet in ENCODINGS.values()]
#: Lower ends of the length classes; a longer run counts as one of the last.
LENGTHS = (16, 20, 24, 32, 40, 56, 80, 128, 256)
SIMULATED = 2_000
P_BINS = 400  # of a tenth of a power of ten each


def symbol_values(run: str) -> tuple[int, np.ndarray]:
    """The narrowest encoding whose alphabet covers the run, and its symbols' values."""
    used = set(run)
    for i, alphabet in enumerate(ENCODINGS.values()):
        if used <= set(alphabet) or i == len(ENCODINGS) - 1:
            at = {c: v for v, c in enumerate(alphabet)} | ({"-": 62, "_": 63} if alphabet is BASE64 else {})
            return i, np.array([at[c] for c in run])
    raise AssertionError


def deviation(values: np.ndarray, k: int) -> np.ndarray:
    """Summed deviation from randomness of each row of symbol values below ``k``; about 2 for random rows."""
    values = np.atleast_2d(values)
    rows, n = values.shape
    counts = np.bincount((values + k * np.arange(rows)[:, None]).ravel(), minlength=rows * k).reshape(rows, k)
    chi = (k / n * (counts.astype(float) ** 2).sum(1) - n - (k - 1)) / math.sqrt(2 * (k - 1))
    high = values >= k / 2
    switches = (high[:, 1:] != high[:, :-1]).sum(1)
    runs = np.abs(switches - (n - 1) / 2) / math.sqrt((n - 1) / 4)
    unit = (values - (k - 1) / 2) / math.sqrt((k * k - 1) / 12)
    serial = np.abs((unit[:, 1:] * unit[:, :-1]).sum(1)) / math.sqrt(n - 1)
    return np.maximum(chi, 0) + runs + serial


def length_class(n: int) -> int:
    return max(i for i, least in enumerate(LENGTHS) if n >= least)


def character_transitions(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each base-64 symbol follows another in all texts (64 x 64)."""
    code = np.full(256, 64, np.int64)
    for value, c in enumerate(BASE64):
        code[ord(c)] = value

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(65 * 65, np.int64)
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    seen = code[np.frombuffer(value.as_buffer(), np.uint8)]
                    total += np.bincount(seen[:-1] * 65 + seen[1:], minlength=65 * 65)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pair, "n": total[pair]})

    rows = docs.select(F.col(text).cast("string")).mapInArrow(count, "pair long, n long")
    table = np.zeros(65 * 65)
    for pair, n in rows.groupBy("pair").agg(F.sum("n")).collect():
        table[pair] = n
    return table.reshape(65, 65)[:64, :64]


def ordinary_deviations(transitions: np.ndarray, seed: int = 7) -> np.ndarray:
    """Mean, spread and random-string bound of the deviation, by encoding and length class."""
    rng = np.random.default_rng(seed)
    out = np.zeros((len(ENCODINGS), len(LENGTHS), 3))
    for e, alphabet in enumerate(ENCODINGS.values()):
        at, k = [BASE64.index(c) for c in alphabet], len(alphabet)
        chain = transitions[np.ix_(at, at)] + 0.01
        start = chain.sum(1).cumsum() / chain.sum()
        step = (chain / chain.sum(1, keepdims=True)).cumsum(1)
        values = np.zeros((SIMULATED, LENGTHS[-1]), np.int64)
        values[:, 0] = np.searchsorted(start, rng.random(SIMULATED)).clip(max=k - 1)
        for i in range(1, LENGTHS[-1]):
            values[:, i] = (step[values[:, i - 1]] < rng.random((SIMULATED, 1))).sum(1).clip(max=k - 1)
        for c, n in enumerate(LENGTHS):
            ordinary = deviation(values[:, :n], k)
            random = deviation(rng.integers(0, k, (SIMULATED, n)), k)
            out[e, c] = ordinary.mean(), ordinary.std() + 1e-9, np.quantile(random, 0.995)
    return out


def known_spans(text: str, has_run: bool) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms, leftmost without overlap for each kind."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if has_run:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


SPAN = "array<struct<start: long, kind: int, end: long, class: int, p_bin: int>>"


def scan_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.01) -> DataFrame:
    """``docs`` without its text, plus ``spans``: array<struct<kind, start, end>>, in order of start.

    Positions are code points, the end exclusive. Kinds are assign, access,
    hex and random; a random run that overlaps a known form is not repeated.
    A null or empty text has no spans; rows are judged one by one, so repeated
    rows repeat their spans. An existing column named spans is replaced.
    """
    checkpoint_root(docs.sparkSession)
    expected = ordinary_deviations(character_transitions(docs, text))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_spans(value.as_py() or "", expected) for value in batch.column(text)]
            kept = {n: batch.column(n) for n in batch.schema.names if n not in (text, "spans")}
            yield pa.RecordBatch.from_pydict(kept | {"spans": pa.array(spans, _ARROW_SPAN)})

    others = [F.col(f"`{f.name}`") for f in docs.schema if f.name not in (text, "spans")]
    kept_fields = docs.select(*others).schema.fields
    found = docs.select(*others, F.col(text).cast("string")).mapInArrow(
        find, StructType([*kept_fields, *StructType.fromDDL(f"spans {SPAN}")])
    ).checkpoint()
    limits = _false_discovery_limits(found, false_share)
    keep = F.filter("spans", lambda s: (s["kind"] < 3) | (s["p_bin"] >= F.element_at(limits, s["class"] + 1)))
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(F.array_sort(keep), lambda s: F.struct(
        F.element_at(kinds, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.withColumn("spans", named)


_ARROW_SPAN = pa.list_(pa.struct([
    ("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("class", pa.int32()), ("p_bin", pa.int32())]))


def _spans(text: str, expected: np.ndarray) -> list[dict]:
    runs = list(RUN.finditer(text))
    known = known_spans(text, bool(runs))
    out = [(start, kind, end, 0, 0) for start, kind, end in known]
    for m in runs:
        start, end = m.span()
        if any(a < end and start < b for a, _, b in known):
            continue
        e, values = symbol_values(m[0])
        c = length_class(end - start)
        d = float(deviation(values, SIZES[e])[0])
        mean, spread, bound = expected[e, c]
        p = 0.5 * math.erfc((mean - d) / spread / math.sqrt(2)) if d <= bound else 1.0
        out.append((start, 3, end, e * len(LENGTHS) + c, min(P_BINS, int(-10 * math.log10(max(p, 1e-300))))))
    return [dict(zip(("start", "kind", "end", "class", "p_bin"), s)) for s in out]


def _false_discovery_limits(found: DataFrame, false_share: float) -> Column:
    """Least p_bin to report in each class, by the Benjamini-Hochberg rule; runs are counted, never gathered."""
    runs = found.select(F.explode("spans").alias("s")).where("s.kind = 3").groupBy("s.class", "s.p_bin").count()
    counts = np.zeros((len(ENCODINGS) * len(LENGTHS), P_BINS + 1))
    for c, p_bin, n in runs.collect():
        counts[c, p_bin] = n
    as_small = counts[:, ::-1].cumsum(1)[:, ::-1]  # runs with at most this p-value
    highest_p = 10.0 ** (-np.arange(P_BINS + 1) / 10)
    enough = as_small * false_share >= highest_p * counts.sum(1, keepdims=True)
    enough &= as_small > 0
    limits = np.where(enough.any(1), enough.argmax(1), P_BINS + 1)
    return F.array(*[F.lit(int(x)) for x in limits])
