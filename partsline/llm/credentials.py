"""Secrets in texts: patterns find the plain cases, a small convolutional network judges all other candidates.

A candidate is a run of at least twelve of the characters that keys and tokens are made of.  The network reads it letter
by letter together with the text around it.  It is trained on all findings of the patterns and all candidates they pass
over, half of the time without the surrounding text, so that it also knows secrets by their looks.  Tasks sum the gradients
of their candidates, and each step of the training takes the next share of these.  Held-out findings, again all of them,
calibrate its probabilities and set a threshold for each kind of secret: the highest that still recalls nearly all.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsline.llm.storage import stored
from partsline.session import work_dir
from partsline.sources.tables import read_table

KINDS = ("assign", "access", "hex")
# Steps of the training.  Large tables are dealt over all steps; smaller ones come again as soon as a step has enough candidates.
STEPS, STEP_EXAMPLES = 60, 5000
# A step's candidates lie in files of this many, and in no more than ``STEP_FILES``: each gives a gradient to add up.
FILE_EXAMPLES, STEP_FILES = 1500, 32
# Network outputs of held-out candidates are counted in steps of this size, up to a limit on both sides.
OUTPUT_STEP, LARGEST_OUTPUT = 1 / 64, 64
# Share of held-out findings that the thresholds must recall, and how many findings a kind needs to have one.
RECALL = 0.98
FEWEST_FINDINGS = 20
# Marks candidates that are no finding but hold a digit, which are few beside plain words and harder to tell apart.
DIGITS = 1 << len(KINDS)
# Letters of text before and after a candidate that the network reads.
BEFORE, AFTER = 24, 8

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_FOUND = "doc_id long, findings array<struct<start:long,kind:int,end:long,score:double>>"

Span = tuple[int, int, int]


def pattern_findings(text: str, candidates: list[tuple[int, int]]) -> list[Span]:
    """Start, kind and end of what the patterns find, in order.

    Key ids and hexadecimal keys lie inside candidates, which are at least as long.
    """
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    for start, end in candidates:
        for kind, pattern, least in ((1, _ACCESS, 20), (2, _HEX, 24)):
            if end - start >= least:
                found += [(m.start(), kind, m.end()) for m in pattern.finditer(text, start, end) if m.end() - m.start() >= least]
    return sorted(found)


def candidates_of(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _CANDIDATE.finditer(text)]


def kinds_at(found: list[Span], candidates: list[tuple[int, int]]) -> list[int]:
    """For each candidate, the kinds of the findings it overlaps, a bit for each."""
    kinds, begin = [], 0
    for start, end in candidates:
        while begin < len(found) and found[begin][2] <= start:
            begin += 1
        kinds.append(sum({1 << kind for a, kind, b in found[begin:begin + 2 * len(KINDS)] if a < end and b > start}))
    return kinds


class Letters:
    """Candidates with their surroundings as one row of letter numbers, those of the candidates themselves apart."""

    def __init__(self, parts: list[tuple[str, str, str]], surroundings: bool = True):
        if not surroundings:
            parts = [("", value, "") for _, value, _ in parts]
        data = "".join(f"{before}{value}{after}{_GAP}" for before, value, after in parts) + _GAP
        letters = np.minimum(np.frombuffer(data.encode("latin-1", "replace"), dtype=np.uint8), 127).astype(np.int64)
        sizes = np.array([[len(before), len(value), len(after), len(_GAP)] for before, value, after in parts])
        inside = np.repeat(np.tile([0, 128, 0, 0], len(parts)), sizes.ravel())
        letters[:len(inside)] += inside
        self.letters = letters
        self.sizes = sizes[:, :3].sum(axis=1)
        self.starts = np.cumsum(sizes.sum(axis=1)) - sizes.sum(axis=1)

    @cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Of all letters but the gaps: the number of their candidate, and where they stand."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return owner, np.arange(len(owner)) + np.repeat(self.starts - (np.cumsum(self.sizes) - self.sizes), self.sizes)

    @cached_property
    def by_letter(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each place in the reach: the places ordered by the letter read there, these letters, and where each begins."""
        orders = []
        for k in range(REACH):
            letters = self.letters[self.places[1] + k]
            order = np.argsort(letters, kind="stable")
            orders.append((order, *np.unique(letters[order], return_index=True)))
        return orders


REACH, FILTERS = 5, 16
_GAP = "\0" * (REACH - 1)


@dataclass
class Network:
    """One layer of convolutions over letters; the greatest and the mean response of each filter decide."""

    filters: np.ndarray       # per place in the reach and letter, the responses of all filters
    bias: np.ndarray
    weights: np.ndarray       # from the filters' greatest and mean responses to the kinds
    offsets: np.ndarray
    scale: np.ndarray         # calibration: probability = sigmoid(scale * output + shift)
    shift: np.ndarray
    thresholds: np.ndarray

    @staticmethod
    def new(seed: int = 5) -> Network:
        random = np.random.default_rng(seed)
        n = len(KINDS)
        return Network(random.normal(0, 0.2, (REACH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), random.normal(0, 0.2, (2 * FILTERS, n)),
                       np.zeros(n), np.ones(n), np.zeros(n), np.full(n, np.inf))

    def responses(self, x: Letters) -> np.ndarray:
        n = len(x.letters) - REACH + 1
        out = self.filters[0][x.letters[:n]] + self.bias
        for k in range(1, REACH):
            out += self.filters[k][x.letters[k:k + n]]
        return np.maximum(out, 0, out=out)

    def pooled(self, x: Letters, responses: np.ndarray) -> np.ndarray:
        spans = np.stack([x.starts, x.starts + x.sizes], axis=1).ravel()
        return np.concatenate([np.maximum.reduceat(responses, spans)[::2], np.add.reduceat(responses, spans)[::2] / x.sizes[:, None]], axis=1)

    def outputs(self, x: Letters) -> np.ndarray:
        return self.pooled(x, self.responses(x)) @ self.weights + self.offsets

    def probabilities(self, parts: list[tuple[str, str, str]]) -> np.ndarray:
        """Calibrated probability of each kind (columns) for each candidate (rows)."""
        if not parts:
            return np.zeros((0, len(KINDS)))
        return _sigmoid(self.scale * self.outputs(Letters(parts)) + self.shift)

    def gradients(self, x: Letters, truth: np.ndarray, share: np.ndarray) -> list[np.ndarray]:
        """Of the mean loss, by filters, bias, weights and offsets; ``share`` weighs the examples."""
        responses = self.responses(x)
        pooled = self.pooled(x, responses)
        error = (_sigmoid(pooled @ self.weights + self.offsets) - truth) * share
        back = error @ self.weights.T
        owner, at = x.places
        own = responses[at]
        slope = (own == pooled[owner, :FILTERS]) * back[owner, :FILTERS] + (back[:, FILTERS:] / x.sizes[:, None])[owner]
        slope = (slope * (own > 0)).astype(np.float32)
        filters = np.zeros_like(self.filters)
        for k, (order, letters, first) in enumerate(x.by_letter):
            filters[k][letters] = np.add.reduceat(slope[order], first)
        return [filters, slope.sum(axis=0), pooled.T @ error, error.sum(axis=0)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class Descent:
    """Steps down a gradient, scaled by its running mean and size (Adam)."""

    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self.rate, self.steps = values, rate, 0
        self.mean = [np.zeros_like(v) for v in values]
        self.square = [np.zeros_like(v) for v in values]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for value, gradient, mean, square in zip(self.values, gradients, self.mean, self.square, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value -= self.rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)


def _weights(counts: dict[int, int]) -> dict[int, np.ndarray]:
    """For an example of each combination of kinds, its weight for every kind.

    Findings of a kind weigh as much as the rest together, and so do the combinations on either side.
    """
    truth = {kinds: np.array([kinds >> k & 1 for k in range(len(KINDS))]) for kinds in counts}
    found = sum(truth.values(), np.zeros(len(KINDS)))
    return {kinds: 0.5 / np.where(t == 1, found, np.maximum(len(counts) - found, 1)) / counts[kinds] for kinds, t in truth.items()}


def _examples(batch: pa.RecordBatch) -> tuple[list[tuple[str, str, str]], list[int]]:
    before, value, after, kinds = (batch[c].to_pylist() for c in ("before", "value", "after", "kinds"))
    return list(zip(before, value, after, strict=True)), kinds


def _gradients(examples: DataFrame, network: Network, weights: dict[int, np.ndarray], surroundings: bool) -> list[np.ndarray]:
    """The gradient over all ``examples``: every task adds up its own."""
    shapes = [v.shape for v in (network.filters, network.bias, network.weights, network.offsets)]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(map(math.prod, shapes)))
        for batch in batches:
            parts, kinds = _examples(batch)
            if parts:
                truth = np.array([[k >> i & 1 for i in range(len(KINDS))] for k in kinds], dtype=float)
                found = network.gradients(Letters(parts, surroundings), truth, np.stack([weights[k] for k in kinds]))
                total += np.concatenate([g.ravel() for g in found])
        yield pa.record_batch({"gradient": pa.array([total.tobytes()], pa.binary())})

    rows = examples.mapInArrow(add_up, "gradient binary").collect()
    total = sum((np.frombuffer(r["gradient"]) for r in rows), np.zeros(sum(map(math.prod, shapes))))
    return [g.reshape(shape) for g, shape in zip(np.split(total, np.cumsum([math.prod(x) for x in shapes])[:-1]), shapes, strict=True)]


def _output_counts(examples: DataFrame, network: Network) -> np.ndarray:
    """How often the network gives each output: rows of combination of kinds, kind, output and count."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, kinds = _examples(batch)
            if parts:
                outputs = np.clip(network.outputs(Letters(parts)), -LARGEST_OUTPUT, LARGEST_OUTPUT)
                places = np.floor(outputs / OUTPUT_STEP).astype(np.int64)
                rows = np.stack([np.repeat(kinds, len(KINDS)), np.tile(np.arange(len(KINDS)), len(kinds)), places.ravel()], axis=1)
                rows, n = np.unique(rows, axis=0, return_counts=True)
                yield pa.record_batch({"kinds": rows[:, 0], "kind": rows[:, 1], "place": rows[:, 2], "n": n})

    counted = examples.mapInArrow(count, "kinds long, kind long, place long, n long").groupBy("kinds", "kind", "place").agg(F.sum("n"))
    found = np.array([tuple(r) for r in counted.collect()], dtype=float).reshape(-1, 4)
    found = found[np.lexsort(found.T[:3])]
    found[:, 2] *= OUTPUT_STEP
    return found


def train(examples: DataFrame | None, steps: int = STEPS) -> Network:
    """A network from all of ``examples``, see ``labelled_candidates``; without any it reports nothing.

    A quarter of them is held out for calibration and thresholds.  A kind with few held-out findings is never reported.
    """
    network = Network.new()
    if not examples:
        return network
    examples = stored(examples.withColumn("held_out", F.crc32("value") % 4 == 0), "candidates")
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for r in examples.groupBy("held_out", "kinds").count().collect():
        counts[r["held_out"]][r["kinds"]] = r["count"]
    n = sum(counts[False].values())
    if not n or sum(counts[True].values()) < FEWEST_FINDINGS:
        return network
    shares = min(steps, -(-n // STEP_EXAMPLES))
    files = min(STEP_FILES, -(-n // shares // FILE_EXAMPLES))
    place = F.xxhash64("before", "value", "after")
    dealt = (examples.where("not held_out").withColumn("share", F.pmod(place, F.lit(shares)).cast("int"))
             .withColumn("file", F.pmod(F.shiftright(place, 20), F.lit(files)).cast("int")))
    path = work_dir(examples.sparkSession, "training")
    (dealt.repartition(shares * files, "share", "file").sortWithinPartitions("share", "file", "value", "before", "after")
     .write.partitionBy("share", "file").parquet(path))
    weights = _weights(counts[False])
    descent = Descent([network.filters, network.bias, network.weights, network.offsets], rate=0.02)
    schema = examples.schema
    for k in range(steps):
        batch = examples.sparkSession.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{path}/share={k % shares}")
        # Every share comes with the surrounding text and without it in turns.
        descent.step(_gradients(batch, network, weights, surroundings=(k + k // shares) % 2 == 0))
    found = _output_counts(examples.where("held_out"), network)
    kinds, kind, outputs, number = found[:, 0].astype(int), found[:, 1].astype(int), found[:, 2], found[:, 3]
    actual = kinds >> kind & 1
    weights = _weights(counts[True])
    weight = number * np.array([weights[a][b] for a, b in zip(kinds.tolist(), kind.tolist(), strict=True)])
    calibration = Descent([network.scale, network.shift], rate=0.05)
    for _ in range(200):
        error = (_sigmoid(network.scale[kind] * outputs + network.shift[kind]) - actual) * weight
        calibration.step([np.bincount(kind, error * outputs, len(KINDS)), np.bincount(kind, error, len(KINDS))])
    chances = _sigmoid(network.scale[kind] * outputs + network.shift[kind])
    for k in range(len(KINDS)):
        own = np.flatnonzero((kind == k) & (actual == 1))
        own = own[np.argsort(chances[own], kind="stable")]
        total = number[own].sum()
        if total >= FEWEST_FINDINGS:
            network.thresholds[k] = chances[own][np.searchsorted(np.cumsum(number[own]), int((1 - RECALL) * total), side="right")]
    return network


def _parts(text: str, start: int, end: int) -> tuple[str, str, str]:
    return text[max(0, start - BEFORE):start], text[start:end], text[end:end + AFTER]


def labelled_candidates(docs: DataFrame) -> DataFrame:
    """All distinct candidates of ``docs`` with the text around them and ``kinds``, what the patterns find there, a bit for each kind."""

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str, str, int], None] = {}
            for text in batch["text"]:
                text = text.as_py() or ""
                candidates = candidates_of(text)
                for span, kinds in zip(candidates, kinds_at(pattern_findings(text, candidates), candidates), strict=True):
                    found[*_parts(text, *span), kinds or DIGITS * any(map(str.isdigit, text[span[0]:span[1]]))] = None
            columns = list(zip(*found, strict=True)) or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int32()), strict=True)],
                                  names=["before", "value", "after", "kinds"])

    return docs.select("text").mapInArrow(label, "before string, value string, after string, kinds int").distinct()


def find_secrets(docs: DataFrame, network: Network) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``findings``, an array of ``start``, ``kind``, ``end`` and ``score``.

    Positions count code points, the end lies behind the last.  ``kind`` is a place in ``KINDS``.  What the patterns find has
    score 1; the network adds candidates that no pattern touches, with their probability.  Null and empty texts have no
    findings; repeated rows are searched each; other columns are ignored.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, open_candidates, parts, letters = [], [], [], 0

            def judge() -> None:
                for (row, start, end), chances in zip(open_candidates, network.probabilities(parts), strict=True):
                    kind = int(np.argmax(chances - network.thresholds))
                    if chances[kind] >= network.thresholds[kind]:
                        rows[row].append((start, kind, end, float(chances[kind])))
                open_candidates.clear()
                parts.clear()

            for value in batch["text"]:
                text = value.as_py() or ""
                candidates = candidates_of(text)
                found = pattern_findings(text, candidates)
                rows.append([(*span, 1.0) for span in found])
                for span, kinds in zip(candidates, kinds_at(found, candidates), strict=True):
                    if not kinds:
                        open_candidates.append((len(rows) - 1, *span))
                        parts.append(_parts(text, *span))
                        letters += BEFORE + AFTER + span[1] - span[0]
                if letters > 1 << 18:
                    judge()
                    letters = 0
            judge()
            findings = [[dict(zip(("start", "kind", "end", "score"), f, strict=True)) for f in sorted(row)] for row in rows]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "findings": pa.array(findings, kind)})

    return docs.select("doc_id", "text").mapInArrow(find, _FOUND)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: how many of each kind the patterns find, a digest of those, and all with their places."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, train(labelled_candidates(docs)))

    def listed(findings: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", names[f["kind"]], f["start"], f["end"])), ",")

    plain = F.filter("findings", lambda f: f["score"] == 1)
    kinds = F.transform(plain, lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
