"""Secret scan: credential patterns, and tokens that pass for random.

Two things find spans:

* Patterns: assignments to names such as ``password``, access key ids and
  hexadecimal strings.
* A battery of randomness tests on every other token of key characters. The
  token's encoding is inferred from its characters, and three statistics are
  compared with what ordinary words of that length show: how evenly the
  alphabet is used (chi-squared), how often the kind of character changes
  (runs), and how neighbouring characters correlate. Each gives a p-value
  under "this is text"; Fisher's method joins them. A token must also not be
  more regular than chance allows, which rules out rows of one character and
  counting sequences.

Short tokens say little, long ones a lot, and there are far more short ones.
So the cut-off on p is set per length class by the Benjamini-Hochberg rule
over all tokens of the corpus: in each class at most ``false_share`` of what
is reported is expected to be text.

Tokens without digits have classes of their own, as ordinary long words are
among them. So are names in program code, whose capitals make them look more
random than prose does. How often text gets a small p is therefore read from
the corpus in these classes: among much code, only clearer cases count.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import pieces

#: Kinds of pattern spans, in the order in which they are listed.
KINDS = ("assign", "access", "hex")
RANDOM = "random"

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_MIN_ASSIGNED = 12

_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: Encodings by their alphabets, the narrowest first.
_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
_RANKS = [{c: i for i, c in enumerate(a)} for a in _ALPHABETS]
#: Chance that two letters of ordinary text are equal, and that the kind changes from one to the next.
_TEXT_MATCH, _TEXT_CHANGE = 0.066, 0.12
#: p-values are counted in steps of a quarter of a power of ten.
_STEPS, _LAST_STEP = 4, 200
#: Beyond this size, counts follow the normal distribution closely enough.
_EXACT = 500


def _poisson_up_to(k: int, mean: float) -> float:
    if mean > _EXACT:
        return _normal_beyond((mean - k) / math.sqrt(mean))
    term = total = math.exp(-mean)
    for i in range(1, k + 1):
        term *= mean / i
        total += term
    return min(1.0, total)


def _binomial_from(k: int, n: int, p: float) -> float:
    if n > _EXACT:
        return _normal_beyond((k - n * p) / math.sqrt(n * p * (1 - p)))
    return min(1.0, sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1)))


def _normal_beyond(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def text_p_value(token: str) -> float | None:
    """Chance that ordinary text of this length looks as random as ``token``.

    None for a token that is not random either: its alphabet use, runs or
    serial correlation are further from uniform randomness than one in 10,000
    random tokens of its encoding.
    """
    token = token.rstrip("=")
    ranks = next((r for r in _RANKS if all(c in r for c in token)), None)
    if ranks is None:
        return None
    n, size = len(token), len(ranks)
    equal = sum(c * (c - 1) // 2 for c in Counter(token).values())
    pairs = n * (n - 1) / 2
    # The chi-squared statistic is a linear function of the number of equal pairs.
    chi = (size / n) * (2 * equal + n) - n
    free = size - 1
    if _normal_beyond((chi - free) / math.sqrt(2 * free * (n - 1) / n)) < 1e-4:
        return None
    kinds = [c.isdigit() + 2 * c.isupper() for c in token]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    share = [kinds.count(k) / n for k in set(kinds)]
    change = 1 - sum(s * s for s in share)
    if _normal_beyond(abs(changes - (n - 1) * change) / math.sqrt((n - 1) * change * (1 - change) + 1)) < 5e-5:
        return None
    x = [ranks[c] for c in token]
    mean = sum(x) / n
    spread = sum((v - mean) ** 2 for v in x) or 1.0
    serial = sum((a - mean) * (b - mean) for a, b in zip(x, x[1:])) / spread
    if _normal_beyond(abs(serial) * math.sqrt(n)) < 5e-5:
        return None
    p = (
        _poisson_up_to(equal, pairs * _TEXT_MATCH),
        _binomial_from(changes, n - 1, _TEXT_CHANGE),
        # In text, vowels and consonants alternate, which shows as a negative correlation.
        _normal_beyond((serial + 0.2) * math.sqrt(n)),
    )
    half = -sum(math.log(max(v, 1e-300)) for v in p)
    return math.exp(-half) * (1 + half + half * half / 2)


def _token_class(token: str) -> int:
    """Tokens of similar length; negative for those without digits."""
    n = len(token)
    length = min(n, 1023).bit_length() * 2 + (n >> max(n.bit_length() - 2, 0) & 1)
    return length if any(c.isdigit() for c in token) else -length


def _step(p: float) -> int:
    return min(_LAST_STEP, int(-math.log10(max(p, 1e-300)) * _STEPS))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every pattern match, by start and then kind."""
    found = []
    low = text.lower()
    if any(w in low for w in _ASSIGN_WORDS):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= _MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def _candidates(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, class and step of p of each token that could be random."""
    for m in _TOKEN.finditer(text):
        p = text_p_value(m.group())
        if p is not None:
            yield m.start(), m.end(), _token_class(m.group()), _step(p)


def _fall(steps: dict[int, int]) -> float:
    """The power of p that tells how often text in a class gets a value below p; 1 if it is like prose.

    Random tokens hardly have a p above 0.001, so the share of those above it
    that are below 0.1 shows the text. Ten tokens of prose are added, so that
    a few tokens don't decide.
    """
    high = sum(n for s, n in steps.items() if s < 3 * _STEPS)
    low = sum(n for s, n in steps.items() if _STEPS <= s < 3 * _STEPS)
    share = (low + 1) / (high + 10)
    # With y = 0.1 ** power, the share is (y - y ** 3) / (1 - y ** 3).
    y = (math.sqrt(1 + 4 * share / (1 - share)) - 1) / 2
    return min(1.0, max(0.0, -math.log10(y)))


def cut_offs(docs: DataFrame, text_col: str = "text", false_share: float = 0.01) -> dict[int, int]:
    """For each class of tokens, the step of p from which tokens count as secrets.

    Counts the tokens of all documents by class and step; only that table of
    fixed size comes to the driver. A class in which no step is safe is absent.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update((c, s) for _, _, c, s in _candidates(text or ""))
        rows = sorted(seen)
        yield pa.record_batch(
            [pa.array([r[i] for r in rows], pa.int32()) for i in (0, 1)] + [pa.array([seen[r] for r in rows], pa.int64())],
            ["class", "step", "n"],
        )

    rows = (
        docs.select(text_col).mapInArrow(tally, "class int, step int, n long")
        .groupBy("class", "step").agg(F.sum("n").alias("n")).collect()
    )
    found: dict[int, int] = {}
    power = 1.0
    # From short to long: what makes short names look random does so even more in long ones.
    for kind in sorted({r["class"] for r in rows}, key=abs):
        steps = {r["step"]: r["n"] for r in rows if r["class"] == kind}
        total, above = sum(steps.values()), 0
        if kind < 0:
            power = min(power, _fall(steps))
        for step in sorted(steps, reverse=True):
            above += steps[step]
            if total * 10 ** (-step * (power if kind < 0 else 1) / _STEPS) <= false_share * above:
                found[kind] = step
    return found


def all_spans(text: str, cuts: dict[int, int]) -> tuple[list, list]:
    """The pattern spans of a text, and these together with its random tokens."""
    base = pattern_spans(text)
    more = [(a, b, RANDOM) for a, b, c, s in _candidates(text) if s >= cuts.get(c, _LAST_STEP + 1)]
    order = {k: i for i, k in enumerate((*KINDS, RANDOM))}
    return base, sorted([*base, *more], key=lambda s: (s[0], order[s[2]])) if more else base


def _joined(spans: list) -> str:
    return ",".join(f"{k}:{a}:{b}" for a, b, k in spans)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """One row per document: counts by kind, a digest of the pattern spans, and all spans.

    Spans are ``kind:start:end`` in characters, end exclusive, joined by
    commas. A null text is an empty one. Other columns are ignored.
    """
    cuts = cut_offs(docs, text_col, false_share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = [all_spans(t or "", cuts) for t in piece.column("text").to_pylist()]
            counts = [pa.array([sum(s[2] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS]
            digests = [hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in found]
            spans = [_joined(both) for _, both in found]
            yield pa.record_batch(
                [piece.column("id"), *counts, pa.array(digests), pa.array(spans)],
                [id_col, *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]", false_share: float = 0.01) -> DataFrame:
    """``docs`` with every found span replaced by ``mark``; all else stays as it is."""
    cuts = cut_offs(docs, text_col, false_share)
    at = docs.columns.index(text_col)

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        parts, done = [], 0
        for start, end, _ in all_spans(text, cuts)[1]:
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if done else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            columns = [texts if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.record_batch(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
