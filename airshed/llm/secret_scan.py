"""Secrets in texts: fixed patterns, and a character network for what they miss.

Patterns find assignments to credential names, access keys and long hexadecimal
strings.  Every other run of letters, digits and key punctuation that mixes
letters with digits is a candidate, and so is each part of it between slashes and
equals signs; a small convolutional network reads its characters and those around
it, those of a long one in overlapping windows.  A candidate that scores above the
threshold becomes a finding of the kind ``model``; where several overlap, one.

The network is trained on labelled findings: what the patterns find in a bounded
sample of the corpus against its long words and numbers, each also shown with
other values and in other surroundings, so that neither a name before the value
nor one alphabet decides.  Scores are calibrated on held-out examples, and the
threshold is the highest one that still finds the wanted share of them.

A null or empty text has no findings.  Repeated rows are scanned as often as they
come; an empty table gives no rows, and a corpus without findings trains on
generated values alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.tables import read_table

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
PART = re.compile(r"[^/=]+")

# What the network reads of a candidate: characters before it, of its head and tail, after it.
BEFORE, VALUE, AFTER = 24, 48, 8
LENGTH = BEFORE + VALUE + AFTER
# From one window over a long candidate to the next.
STEP = 16
# Characters below this code are told apart; the rest share one code.
ALPHABET = 128
EMBEDDED, WIDTH, FILTERS = 8, 5, 32
# Documents that training reads, at most: with findings, and of any kind.
SAMPLE_ROWS = 400
RECALL = 0.98


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """The findings of the patterns as (start, end, kind), ordered by start, then kind."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return in_order(spans)


def in_order(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, found: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, int, int]]:
    """What the network reads, and the finding that it stands for: (start, end, first, last).

    Runs are cut around the findings of the patterns.  A key may hold slashes, or lie
    between the slashes of a path, so both the run and its parts are read.  A window
    over a long run stands for all parts that it touches.
    """
    def mixed(a: int, b: int) -> bool:
        return b - a >= SHORTEST and bool(re.search("[0-9]", text[a:b]) and re.search("[A-Za-z]", text[a:b]))

    def windows(a: int, b: int) -> Iterator[tuple[int, int]]:
        for end in range(min(a + VALUE, b), b + STEP, STEP):
            yield max(a, min(end, b) - VALUE), min(end, b)
            if end >= b:
                break

    found = sorted(found)
    k = 0
    for m in CANDIDATE.finditer(text):
        at, end = m.span()
        while k < len(found) and found[k][1] <= at:
            k += 1
        free = []
        for start, stop, _ in found[k:]:
            if start >= end:
                break
            free.append((at, start))
            at = max(at, stop)
        for a, b in [*free, (at, end)]:
            if not mixed(a, b):
                continue
            parts = [p.span() for p in PART.finditer(text, a, b)]
            first = last = 0
            for start, stop in windows(a, b):
                if b - a <= VALUE:
                    yield a, b, a, b
                elif mixed(start, stop):
                    while parts[first][1] <= start and first < len(parts) - 1:
                        first += 1
                    while last < len(parts) - 1 and parts[last + 1][0] < stop:
                        last += 1
                    yield start, stop, min(start, parts[first][0]), max(stop, parts[last][1])
            for c, d in parts:
                if (c, d) != (a, b) and mixed(c, d):
                    yield from ((start, stop, c, d) for start, stop in windows(c, d) if mixed(start, stop))


def window(text: str, start: int, end: int) -> np.ndarray:
    """The character codes the network reads; 0 where there is no character."""
    half = VALUE // 2
    value = text[start:end] if end - start <= VALUE else text[start:start + half] + text[end - half:end]
    seen = (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + value.ljust(VALUE, "\0")
            + text[end:end + AFTER].ljust(AFTER, "\0"))
    return np.array([min(ord(c), ALPHABET - 1) for c in seen], np.int64)


@dataclass
class Network:
    """Embedding, one convolution, maximum and mean over the value, and a logistic output."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5
    # The share of held-out ordinary strings that reach the threshold.
    false_positives: float = 0.0

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        sizes = {"embed": (ALPHABET, EMBEDDED), "filters": (WIDTH * EMBEDDED, FILTERS), "bias": (FILTERS,),
                 "out": (2 * FILTERS,), "out_bias": (1,)}
        return cls({n: rng.normal(0, 0.3 if n == "embed" else 0.15, s) for n, s in sizes.items()})

    def _forward(self, x: np.ndarray) -> tuple:
        w = self.weights
        columns = np.lib.stride_tricks.sliding_window_view(w["embed"][x], WIDTH, axis=1)
        columns = columns.transpose(0, 1, 3, 2).reshape(len(x), LENGTH - WIDTH + 1, -1)
        active = np.maximum(columns @ w["filters"] + w["bias"], 0)
        inside = active[:, BEFORE:BEFORE + VALUE - WIDTH + 1]
        pooled = np.concatenate([active.max(1), inside.mean(1)], 1)
        return columns, active, pooled, pooled @ w["out"] + w["out_bias"][0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probabilities that the candidates are secrets."""
        logits = np.concatenate([self._forward(x[i:i + 512])[3] for i in range(0, len(x), 512)])
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -30, 30)))

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        columns, active, pooled, logits = self._forward(x)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(x)
        to_pool = error[:, None] * w["out"]
        to_active = np.zeros_like(active)
        rows, filters = np.indices((len(x), FILTERS))
        to_active[rows, active.argmax(1), filters] = to_pool[:, :FILTERS]
        inside = VALUE - WIDTH + 1
        to_active[:, BEFORE:BEFORE + inside] += to_pool[:, None, FILTERS:] / inside
        to_active *= active > 0
        flat = to_active.reshape(-1, FILTERS)
        to_columns = (to_active @ w["filters"].T).reshape(len(x), -1, WIDTH, EMBEDDED)
        to_embedded = np.zeros((len(x), LENGTH, EMBEDDED))
        for k in range(WIDTH):
            to_embedded[:, k:k + to_columns.shape[1]] += to_columns[:, :, k]
        codes = np.eye(ALPHABET)[x.ravel()]
        return {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True), "bias": flat.sum(0),
                "filters": columns.reshape(len(flat), -1).T @ flat,
                "embed": codes.T @ to_embedded.reshape(-1, EMBEDDED)}


def fit(x: np.ndarray, y: np.ndarray, recall: float = RECALL, epochs: int = 8, seed: int = 5) -> Network:
    """Train with Adam on four fifths; calibrate and set the threshold on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, rest = order[:len(x) // 5], order[len(x) // 5:]
    net = Network.fresh(rng)
    first = {n: np.zeros_like(v) for n, v in net.weights.items()}
    second = {n: np.zeros_like(v) for n, v in net.weights.items()}
    step = 0
    for _ in range(epochs):
        rng.shuffle(rest)
        for i in range(0, len(rest), 128):
            step += 1
            for n, g in net.gradients(x[rest[i:i + 128]], y[rest[i:i + 128]]).items():
                first[n] = 0.9 * first[n] + 0.1 * g
                second[n] = 0.999 * second[n] + 0.001 * g * g
                net.weights[n] -= 5e-3 * (first[n] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[n] / (1 - 0.999 ** step)) + 1e-8)
    # Calibration: a logistic curve over the held-out logits.
    logits = np.concatenate([net._forward(x[held[i:i + 512]])[3] for i in range(0, len(held), 512)])
    for _ in range(300):
        wrong = 1 / (1 + np.exp(-np.clip(net.scale * logits + net.shift, -30, 30))) - y[held]
        net.scale -= 0.1 * float((wrong * logits).mean())
        net.shift -= 0.1 * float(wrong.mean())
    secret = np.sort(net.scores(x[held[y[held] == 1]]))
    if len(secret):
        net.threshold = float(secret[int((1 - recall) * len(secret))])
    ordinary = net.scores(x[held[y[held] == 0]]) if (y[held] == 0).any() else np.zeros(1)
    net.false_positives = float((ordinary >= net.threshold).mean())
    return net


def training_examples(found: list[str], plain: list[str], seed: int = 3,
                      copies: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    """Labelled windows from texts with findings and from other texts.

    Values and surroundings are exchanged: a secret also appears after ordinary
    words, and words, names, dates and numbers appear after credential names.
    """
    rng = np.random.default_rng(seed)
    values = [t[a:b].split('"')[-1].split(" ")[-1] for t in found for a, b, _ in base_spans(t)]
    words = [w for t in plain for w in re.findall(r"[A-Za-z]{2,}", t[:5000])] or ["the", "and", "word"]
    alphabets = ["0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
                 "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
                 "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"]

    def pick(options):
        return options[rng.integers(len(options))]

    def secret() -> str:
        if values and rng.random() < 0.3:
            return pick(values)
        return "".join(rng.choice(list(pick(alphabets)), rng.integers(20, 64)))

    def ordinary() -> str:
        """A long run that is no secret: joined words with numbers, a date, a path, a number."""
        number = str(rng.integers(1, 10 ** rng.integers(1, 9)))
        joined = pick(["-", "_", "/", ""]).join(pick(words) for _ in range(rng.integers(2, 7)))
        date = f"20{rng.integers(10, 40)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}"
        return pick([joined + number, number + joined, joined + "-" + number, date + "-" + joined,
                     joined + "/" + date, number * 4 + "x", pick(words) + "=" * 16 + number, joined])

    def around(value: str) -> str:
        before = " ".join(pick(words) for _ in range(5))
        name = pick(["", "", "", pick(NAMES) + pick([" = ", ": ", "="]), pick(words) + pick([" = ", ": ", "="])])
        mark = pick(["", "", '"', "'"])
        return f"{before} {name}{mark}\0{value}\0{mark} {pick(words)} {pick(words)}"

    windows, labels = [], []
    for k in range(2 * copies):
        before, value, after = around(secret() if k % 2 else ordinary()).split("\0")
        windows.append(window(before + value + after, len(before), len(before) + len(value)))
        labels.append(k % 2)
    return np.array(windows), np.array(labels, float)


def train_on(df: DataFrame, text_col: str = "text") -> Network:
    """A network trained on at most SAMPLE_ROWS texts with findings and as many others."""
    texts = df.select(F.col(text_col).alias("text")).filter("text IS NOT NULL")
    marked = texts.filter(F.col("text").rlike("[0-9a-f]{24}|AKIA[A-Z0-9]{16}")).limit(SAMPLE_ROWS)
    return fit(*training_examples([r.text for r in marked.collect()],
                                  [r.text for r in texts.select(F.substring("text", 1, 5000).alias("text"))
                                   .limit(SAMPLE_ROWS).collect()]))


def find_secrets(texts: list[str], net: Network) -> list[list[tuple[int, int, str]]]:
    """The findings of every text, those of the patterns and the network's."""
    found = [base_spans(t) for t in texts]
    asked = ((i, *c) for i, t in enumerate(texts) for c in candidates(t, found[i]))
    keys: dict[int, list[tuple[int, int]]] = {}
    while part := list(islice(asked, 4096)):
        scores = net.scores(np.array([window(texts[i], a, b) for i, a, b, _, _ in part]))
        for (i, _, _, first, last), score in zip(part, scores):
            if score >= net.threshold:
                keys.setdefault(i, []).append((first, last))
    for i, spans in keys.items():
        joined: list[tuple[int, int]] = []
        for a, b in sorted(spans):
            if joined and a < joined[-1][1]:
                joined[-1] = joined[-1][0], max(b, joined[-1][1])
            else:
                joined.append((a, b))
        found[i] += [(a, b, "model") for a, b in joined]
    return [in_order(spans) for spans in found]


def scan_documents(df: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``findings``, an array of (kind, start, end)."""
    struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_secrets([x.as_py() or "" for x in batch.column(text_col)], net)
            rows = [[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(rows, pa.list_(struct))],
                                             [id_col, "findings"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {kind}, findings array<struct<kind:string,start:int,end:int>>")


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[secret]") -> str:
    """The text with every finding, and findings that overlap as one, replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_documents(df: DataFrame, net: Network, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``df`` with the secrets in the text replaced by a mark."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            found = find_secrets([t or "" for t in texts], net)
            cleaned = pa.array([t if t is None else redact(t, s) for t, s in zip(texts, found)], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, cleaned)

    return df.mapInArrow(clean, df.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of every document: counts per pattern, their digest, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    scanned = scan_documents(docs, train_on(docs))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("findings", lambda s: s["kind"] != "model")
    return scanned.select("doc_id", *(of_kind(k).alias(f"n_{k}") for k in KINDS[:3]),
                          F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                          _listed(F.col("findings")).alias("spans"))
