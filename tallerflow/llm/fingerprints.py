"""Document fingerprints by consistent weighted sampling.

A text's terms are its five-word shingles, each weighted by how often it occurs.  For every term and sample,
two gamma variates and a uniform one are derived from the term's hash; together with the weight they give the
term a priority, and the sample keeps the term with the smallest one (Ioffe, 2010).  Two texts keep the same
term with a probability equal to their generalised Jaccard similarity, the sum of the smaller weights over the
sum of the larger ones, so the share of equal samples estimates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallerflow.llm.shingles import SHINGLE_WORDS, word_hashes

#: Samples of a fingerprint; each takes 16 bits.
SAMPLES = 128
#: Terms that are sampled at once, and terms whose samples are held in memory.
STEP, HELD = 1024, 1 << 15
#: Texts are split into words in runs of about so many characters.
RUN_LENGTH = 1 << 20

_SEEDS = np.random.default_rng(12).integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOW = np.uint64(0xFFFF)
_EVEN = (np.arange(1 << 16) + 0.5) / (1 << 16)
#: The sum of two of these is a gamma variate of shape 2, fine-grained where it is small.
_LOGS = -np.log(_EVEN).astype(np.float32)
#: Evenly spread quantiles of the same distribution.
_GRID = np.linspace(0, 20, 1 << 20)
_GAMMA = np.interp(_EVEN, 1 - np.exp(-_GRID) * (1 + _GRID), _GRID).astype(np.float32)


def weighted_terms(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct terms of each text as 64-bit hashes, and how often each occurs.

    A text of fewer than five words is one term; without words it has none.  A-Z count as a-z.
    """
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    starts, words = word_hashes(np.frombuffer(b" ".join(texts) + b" ", np.uint8))
    firsts = np.searchsorted(starts, offsets).tolist()
    rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * _MIX + words[i : i + len(rolled)]
    rolled = (rolled ^ (rolled >> np.uint64(32))) * _MIX
    for first, last in zip(firsts, firsts[1:], strict=False):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(rolled[first : last - SHINGLE_WORDS + 1], return_counts=True)
        else:
            short = last - first
            for word in words[first:last].tolist():
                short = (short * int(_MIX) + word) % 2**64
            yield np.array([short] if last > first else [], np.uint64), np.ones(int(last > first), np.int64)


def _samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each term and sample: priority in the upper half of 32 bits, and a mark of the term in the lower."""
    bits = terms[:, None] * _SEEDS
    bits ^= bits >> np.uint64(32)
    bits *= _MIX
    bits ^= bits >> np.uint64(29)
    r = _GAMMA.take((bits & _LOW).view(np.int64), mode="clip")
    c = _LOGS.take((bits >> np.uint64(16) & _LOW).view(np.int64), mode="clip")
    c += _LOGS.take((bits >> np.uint64(32) & _LOW).view(np.int64), mode="clip")
    np.log(c, out=c)
    bits >>= np.uint64(48)
    b = bits.view(np.int64).astype(np.float32)
    b *= np.float32(2**-16)
    marks = (terms >> np.uint64(40)).astype(np.uint32)[:, None]
    if weights.max() > 1:
        t = np.log(weights.astype(np.float32))[:, None] / r
        t += b
        np.floor(t, out=t)
        marks = marks + t.astype(np.uint32) * np.uint32(40503)
        b -= t
    # log of c * exp(-r * (t - b + 1)), held to 16 bits.
    b -= np.float32(1)
    b *= r
    c += b
    c += np.float32(64)
    c *= np.float32(512)
    np.clip(c, 0, 65535, out=c)
    return c.astype(np.uint32) << np.uint32(16) | (marks & np.uint32(0xFFFF)) | np.uint32(1)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text, as four hexadecimal digits for each sample; all zeros without words."""
    least = np.full((len(texts), SAMPLES), 0xFFFFFFFF, np.uint32)

    def sample(held: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        """Terms that several texts hold with the same weight are sampled once."""
        terms, weights = (np.concatenate([h[i] for h in held]) for i in (1, 2))
        _, first, place = np.unique(terms + weights.astype(np.uint64) * _MIX, return_index=True, return_inverse=True)
        order = np.argsort(weights[first], kind="stable")
        first, rank = first[order], np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        found = np.concatenate([_samples(terms[f], weights[f]) for f in np.split(first, range(STEP, len(first), STEP))])
        at = 0
        for text, own, _ in held:
            np.minimum(least[text], found[rank[place[at : at + len(own)]]].min(axis=0), out=least[text])
            at += len(own)

    held: list[tuple[int, np.ndarray, np.ndarray]] = []
    size = 0
    runs = np.cumsum([len(t) for t in texts]) // RUN_LENGTH
    for run in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(runs)) + 1):
        for text, (terms, weights) in zip(run.tolist(), weighted_terms([texts[i].encode() for i in run]), strict=True):
            for at in range(0, len(terms), HELD):
                held.append((text, terms[at : at + HELD], weights[at : at + HELD]))
                size += len(held[-1][1])
                if size >= HELD:
                    sample(held)
                    held, size = [], 0
    if held:
        sample(held)
    least[least == 0xFFFFFFFF] = 0
    return [row.tobytes().hex() for row in (least & 0xFFFF).astype(">u2")]


def with_fingerprints(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``table`` with a fingerprint column for each text column; ``columns`` maps texts to fingerprints.

    A null text counts as empty, and equal texts have equal fingerprints.  Existing columns of the given names
    are replaced; all others, clashing or not, are passed on, and repeated rows stay repeated.
    """
    fields = ", ".join(f"f{i} string" for i in range(len(columns)))

    @F.pandas_udf(fields)
    def compute(texts: pd.DataFrame) -> pd.DataFrame:
        # Row by row, so that texts that resemble each other come close together; each distinct one once.
        rows = texts.fillna("").to_numpy()
        distinct = list(dict.fromkeys(rows.ravel()))
        found = dict(zip(distinct, fingerprints(distinct), strict=True))
        return pd.DataFrame({f"f{i}": [found[t] for t in rows[:, i]] for i in range(len(columns))})

    found = compute(F.struct(*(F.col(c).cast("string").alias(f"t{i}") for i, c in enumerate(columns))))
    others = [c for c in table.columns if c not in columns.values()]
    return table.select(*others, found.alias("found_fingerprints")) \
        .select(*others, *(F.col(f"found_fingerprints.f{i}").alias(c) for i, c in enumerate(columns.values())))


def likeness(first: Column | str, second: Column | str) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprinted texts, from 0 to 1; null if one is null."""
    # Held in a list, so that both are decoded once for all samples.
    both = F.array(F.struct(F.unhex(first).alias("a"), F.unhex(second).alias("b")))
    places = F.sequence(F.lit(1), F.lit(2 * SAMPLES - 1), F.lit(2))
    equal = F.transform(both, lambda p: F.array_size(F.filter(places, lambda i: F.substring(p["a"], i, F.lit(2)) == F.substring(p["b"], i, F.lit(2)))))
    known = (F.col(first) if isinstance(first, str) else first).isNotNull() & (F.col(second) if isinstance(second, str) else second).isNotNull()
    return F.when(known, equal[0] / SAMPLES)
