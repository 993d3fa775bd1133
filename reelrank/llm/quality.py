"""Text quality from a small convolutional network over bytes, in numpy.

Filters eight bytes wide slide over the whole text.  Their responses are pooled
to the maximum of each chunk of 512 bytes; chunks overlap by half, so nothing is
cut at a chunk's edge.  The mean over all chunks passes one hidden layer and ends
in one probability.  A chunk of ordinary prose excites most filters; markup,
shouting or one word over and over excite others, or few.

The network is trained with Adam on a bounded sample of labelled documents.  A
maximum passes its gradient to one place only, so the backward pass costs little.
Scoring runs inside Spark tasks and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 8  # bytes under a filter
FILTERS = 16
HIDDEN = 16
HALF = 256  # bytes; a chunk is two halves
SLAB = 32  # halves convolved at a time, to stay in the processor's cache
PAD = 0  # a byte without weights, which fills up the last half

SAMPLE_CHUNKS = 24  # chunks that a training document contributes, spread over its whole text
STEP_CHUNKS = 4  # of these, chunks drawn for one training step
EPOCHS = 12
BATCH = 64
RATE = 0.01


@dataclass
class QualityModel:
    """Weights of the network; ``filters`` by place under the filter, byte and filter."""

    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def untrained(cls, rate: float, rng: np.random.Generator) -> QualityModel:
        """Random filters, with the share of good texts as the first guess."""
        def draw(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        filters = draw(0.2, WIDTH, 256, FILTERS)
        filters[:, PAD] = 0
        return cls(filters, np.zeros(FILTERS, np.float32), draw(0.4, FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32),
                   draw(0.3, HIDDEN), np.array([np.log(rate / (1 - rate))], np.float32))

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden activations and probability for each document's mean chunk."""
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.out + self.out_bias[0], -30, 30)))


def _pair_tables(filters: np.ndarray) -> list[np.ndarray]:
    """Responses to two bytes at once, so that a filter needs half as many lookups."""
    return [(filters[j][:, None] + filters[j + 1][None]).reshape(65536, FILTERS) for j in range(0, WIDTH, 2)]


def _chunk_maxima(text: bytes | memoryview, tables: list[np.ndarray]) -> np.ndarray:
    """Highest response of each filter in every chunk, before the bias."""
    n = max(-(-len(text) // HALF), 1)
    data = np.full(n * HALF + WIDTH, PAD, np.intp)
    data[:len(text)] = np.frombuffer(text, np.uint8)
    pairs = data[:-1] * 256 + data[1:]
    highest = np.empty((n, FILTERS), np.float32)
    response, part = np.empty((2, min(n, SLAB) * HALF, FILTERS), np.float32)
    for start in range(0, n, SLAB):
        end = min(n, start + SLAB)
        size, at = (end - start) * HALF, start * HALF
        tables[0].take(pairs[at:at + size], axis=0, out=response[:size], mode="clip")
        for j in range(1, WIDTH // 2):
            tables[j].take(pairs[at + 2 * j:at + 2 * j + size], axis=0, out=part[:size], mode="clip")
            response[:size] += part[:size]
        highest[start:end] = np.maximum.reduceat(response[:size], np.arange(0, size, HALF))
    return np.maximum(highest[:-1], highest[1:]) if n > 1 else highest


def _sample_chunks(text: bytes, rng: np.random.Generator) -> np.ndarray:
    """Up to ``SAMPLE_CHUNKS`` chunks of a text as rows of bytes, spread over all of it."""
    n = max(-(-len(text) // HALF) - 1, 1)
    data = np.full((n + 1) * HALF + WIDTH, PAD, np.uint8)
    data[:len(text)] = np.frombuffer(text, np.uint8)
    first = np.arange(n) if n <= SAMPLE_CHUNKS else np.sort(rng.choice(n, SAMPLE_CHUNKS, replace=False))
    return data[first[:, None] * HALF + np.arange(2 * HALF + WIDTH)]


def _gradients(model: QualityModel, chunks: np.ndarray, starts: np.ndarray, labels: np.ndarray,
               poor: float) -> list[np.ndarray]:
    """Gradient of the mean log loss for each weight; ``starts`` marks each document's first chunk, ``poor`` weighs label 0."""
    n, length = len(chunks), 2 * HALF
    place, highest = np.empty((n, FILTERS), np.intp), np.empty((n, FILTERS), np.float32)
    for at in range(0, n, SLAB // 2):
        part = chunks[at:at + SLAB // 2].astype(np.intp)
        response = model.filters[0].take(part[:, :length], axis=0, mode="clip")
        for j in range(1, WIDTH):
            response += model.filters[j].take(part[:, j:j + length], axis=0, mode="clip")
        response = np.ascontiguousarray(response.transpose(0, 2, 1))
        best = response.argmax(axis=2)
        place[at:at + len(part)], highest[at:at + len(part)] = best, np.take_along_axis(response, best[..., None], axis=2)[..., 0]
    highest += model.bias
    counts = np.diff(np.append(starts, n))
    pooled = np.add.reduceat(np.maximum(highest, 0), starts) / counts[:, None]
    hidden, score = model.combine(pooled)

    loss = ((score - labels) * np.where(labels, 1, poor) / len(labels)).astype(np.float32)
    to_hidden = loss[:, None] * model.out * (hidden > 0)
    to_chunks = np.repeat(to_hidden @ model.hidden.T / counts[:, None], counts, axis=0) * (highest > 0)
    rows, which = np.arange(n)[:, None], np.arange(FILTERS)
    filters = np.stack([np.bincount((chunks[rows, place + j].astype(np.intp) * FILTERS + which).ravel(), to_chunks.ravel(), 256 * FILTERS)
                        for j in range(WIDTH)]).reshape(model.filters.shape)
    filters[:, PAD] = 0
    return [filters, to_chunks.sum(0), pooled.T @ to_hidden, to_hidden.sum(0), hidden.T @ loss, loss.sum(keepdims=True)]


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 11) -> QualityModel:
    """Train on documents given as rows of chunk bytes, with 0/1 labels of both kinds."""
    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(float(labels.mean()), rng)
    weights = model.weights()
    poor = float(labels.mean() / (1 - labels.mean()))  # both kinds count alike
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step, steps = 0, max(EPOCHS * -(-len(texts) // BATCH), 200)
    while step < steps:
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            step += 1
            drawn = [texts[i][rng.choice(len(texts[i]), min(len(texts[i]), STEP_CHUNKS), replace=False)] for i in order[at:at + BATCH]]
            starts = np.cumsum([0, *map(len, drawn[:-1])])
            rate = RATE * (1 - step / (steps + BATCH))
            for w, g, m, s in zip(weights, _gradients(model, np.concatenate(drawn), starts, labels[order[at:at + BATCH]], poor), means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
            if step >= steps:
                break
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 3_000, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel | float:
    """Fit the network on documents with a 0/1 label.

    At most about ``most`` labelled documents are used, chosen by a hash of the
    id, and ``SAMPLE_CHUNKS`` chunks of each.  Null labels and labels without a
    document are ignored, null texts count as empty, and rows that share an id
    share its label.  If only one kind is labelled there is nothing to learn: the
    result is then the share of good documents, 0.5 without any label, which
    becomes every text's score.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("label_id"), F.col(label_col).cast("float").alias("label"))
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("quality"), "label_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = []
            for text in batch.column("text"):
                data = text.as_py().encode()
                drawn.append(_sample_chunks(data, np.random.default_rng(len(data))).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(drawn, pa.binary())], names=["id", "label", "chunks"])

    kind = rows.schema["id"].dataType.simpleString()
    sampled = (rows.join(chosen, F.col("id") == F.col("label_id")).select("id", "text", "label")
               .mapInArrow(sample, f"id {kind}, label float, chunks binary").toArrow().sort_by([("id", "ascending"), ("chunks", "ascending")]))
    values = sampled.column("label").to_numpy()
    if not len(values) or values.min() == values.max():
        return float(values.mean()) if len(values) else 0.5
    return train([np.frombuffer(c.as_buffer(), np.uint8).reshape(-1, 2 * HALF + WIDTH) for c in sampled.column("chunks")], values)


def score_quality(docs: DataFrame, model: QualityModel | float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)``: the probability that each whole text is good; a null text counts as empty, every row is kept."""
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if isinstance(model, float):
        return rows.select(id_col, F.lit(model).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _pair_tables(model.filters)
        for batch in batches:
            pooled = np.zeros((batch.num_rows, FILTERS), np.float32)
            for i, text in enumerate(batch.column(1)):
                pooled[i] = np.maximum(_chunk_maxima(text.as_py().encode(), tables) + model.bias, 0).mean(axis=0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.combine(pooled)[1].astype(np.float64))], names=[id_col, "score"])

    return rows.mapInArrow(score, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")
