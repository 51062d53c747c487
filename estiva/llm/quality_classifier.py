"""Text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks that cover it fully. Each chunk goes through a byte
embedding, a convolution and max pooling. A hidden layer on top of the pooled features lets the
model also detect missing patterns, as in repetitive text. The hidden activations are averaged
across chunks to produce one probability per text.

The network is trained on a bounded sample of labelled texts. Its few thousand weights are
serialised with the tasks, so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from estiva.functions.columns import column
from estiva.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    element_positions,
    slice_by_bytes,
)
from estiva.llm.corpus import binary_labels, select_id_and_text
from estiva.session import materialize, scratch_space

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_WIDTH = 4
EMBEDDING_SIZE = 8
N_FILTERS = 32
N_HIDDEN = 32

DEFAULT_THRESHOLD = 0.3

_PADDING = 256
_CHUNKS_AT_ONCE = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for training.

    The sample holds at most ``max_documents`` untruncated labelled texts and ``max_bytes`` in
    total. Each step uses ``batch_size`` texts, with up to ``chunks_per_step`` chunks resampled from
    across each text. Training stops after ``max_steps`` steps or ``max_epochs`` epochs.
    """

    max_documents: int = 10_000
    max_bytes: int = 48 * 2**20
    max_steps: int = 900
    max_epochs: int = 40
    batch_size: int = 32
    chunks_per_step: int = 3
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class Chunks:
    """Byte chunks for a batch of texts. Text ``i`` has chunks ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Chunks:
        """Split texts into overlapping chunks.

        The last chunk is aligned to the end of its text. Texts shorter than a chunk are padded.
        """
        data, offsets = flatten_bytes(texts)
        sizes = np.diff(offsets)
        last_start = np.maximum(sizes - CHUNK_BYTES, 0)
        counts = 1 + -(-last_start // CHUNK_STRIDE)
        text_idx, chunk_idx = element_positions(counts)
        starts = offsets[text_idx] + np.minimum(
            chunk_idx * CHUNK_STRIDE, last_start[text_idx]
        )
        lengths = np.minimum(sizes, CHUNK_BYTES)[text_idx]
        return cls(
            np.pad(data, (0, CHUNK_BYTES)), starts, lengths, lengths_to_offsets(counts)
        )

    def windows(self, chosen: np.ndarray | slice) -> np.ndarray:
        """Return sliding byte windows, indexed by position, chunk and offset within the filter."""
        position = np.arange(CHUNK_BYTES)[:, None]
        byte_ids = self.data[self.starts[chosen] + position].astype(np.intp)
        byte_ids[position >= self.lengths[chosen]] = _PADDING
        return sliding_window_view(byte_ids, FILTER_WIDTH, axis=0)


@dataclass(frozen=True)
class ByteNetwork:
    """Weights of the byte-level convolutional network.

    The inputs to ``hidden`` are a chunk's max-pooled features, a padding feature and a bias term.
    """

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Return a randomly initialised network that predicts 0.5 for every text."""

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        n_inputs = FILTER_WIDTH * EMBEDDING_SIZE
        return cls(
            init_weights(0.3, _PADDING + 1, EMBEDDING_SIZE),
            init_weights(n_inputs**-0.5, n_inputs, N_FILTERS),
            init_weights(N_FILTERS**-0.5, N_FILTERS + 2, N_HIDDEN),
            init_weights(0, N_HIDDEN),
            init_weights(0, 1),
        )

    def weights(self) -> list[np.ndarray]:
        """Return all weight arrays, in the same order as ``gradients``."""
        return [getattr(self, field.name) for field in fields(self)]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks = Chunks.of(texts)
        pooled = np.empty((len(chunks.starts), N_FILTERS))
        for start in range(0, len(pooled), _CHUNKS_AT_ONCE):
            batch = slice(start, start + _CHUNKS_AT_ONCE)
            pooled[batch] = self._convolve(chunks.windows(batch))[1].max(axis=0)
        _, hidden = self._read(pooled, chunks.lengths)
        return self._combine(hidden, chunks.bounds).round(9)

    def gradients(
        self, chunks: Chunks, chosen: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss.

        Text ``i`` is represented by the chunks ``chosen[bounds[i]:bounds[i + 1]]``.
        """
        windows = chunks.windows(chosen)
        embedded, feature_maps = self._convolve(windows)
        max_idx = (feature_maps.argmax(axis=0), np.arange(len(chosen))[:, None])
        pooled = feature_maps[(*max_idx, np.arange(N_FILTERS))]
        inputs, hidden = self._read(pooled, chunks.lengths[chosen])

        d_logits = (self._combine(hidden, bounds) - labels) / len(labels)
        d_chunks = np.repeat(d_logits / np.diff(bounds), np.diff(bounds))
        d_hidden = np.outer(d_chunks, self.output) * (1 - hidden**2)
        d_pooled = d_hidden @ self.hidden[:N_FILTERS].T
        d_filters = np.einsum("cfi,cf->if", embedded[max_idx], d_pooled)
        flat_idx = windows[max_idx][..., None] * EMBEDDING_SIZE + np.arange(
            EMBEDDING_SIZE
        )
        d_embedded = d_pooled[..., None] * self.filters.T
        d_embedding = np.bincount(
            flat_idx.ravel(), d_embedded.ravel(), self.embedding.size
        )
        return [
            d_embedding.reshape(self.embedding.shape),
            d_filters,
            inputs.T @ d_hidden,
            d_chunks @ hidden,
            d_logits.sum(keepdims=True),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
        output_shape = (*windows.shape[:2], -1)
        return embedded.reshape(output_shape), (embedded @ self.filters).reshape(
            output_shape
        )

    def _read(
        self, pooled: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        padding_feature = np.log((CHUNK_BYTES + 1) / (lengths + 1))
        inputs = np.column_stack([pooled, padding_feature, np.ones(len(lengths))])
        return inputs, np.tanh(inputs @ self.hidden)

    def _combine(self, hidden: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        logits = (
            np.add.reduceat(hidden @ self.output, bounds[:-1]) / np.diff(bounds)
            + self.bias
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train the network on a sample of texts with 0/1 labels, within the ``training`` limits.

    Sampling uses a hash of the ids, so reruns give the same network. Null, conflicting and
    unmatched labels are ignored, duplicate rows count once, and null text is treated as empty.
    With no labels, the network predicts 0.5 for every text.
    """
    sample = _collect_labelled_sample(
        select_id_and_text(docs, id_col, text_col),
        binary_labels(labels, id_col, label_col),
        training,
    )
    rng = np.random.default_rng(training.seed)
    network = ByteNetwork.untrained(rng)
    if len(sample):
        chunks = Chunks.of(sample["text"].combine_chunks())
        _descend(network, chunks, sample["good"].to_numpy(), training, rng)
    # Quantise the weights so the convolution is exact in float32. A text's score then can't depend
    # on the platform's summation order or on the other texts in its batch.
    return replace(
        network,
        embedding=np.round(network.embedding * 128) / 128,
        filters=np.round(network.filters * 512) / 512,
    )


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Return the probability of label 1 for the untruncated text. Null is treated as empty."""

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch in slice_by_bytes(texts, 2**20):
            scores[batch] = network.probabilities(texts[batch])
        return pa.array(scores)

    return predict_quality(text)


def drop_low_quality(
    docs: DataFrame,
    network: ByteNetwork,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at or above the threshold, preserving all columns.

    The score depends only on the text, so duplicate rows are all kept or all dropped. Empty input
    gives an empty result.
    """
    return docs.where(quality_score(column(text_col), network) >= threshold)


def _collect_labelled_sample(
    texts: DataFrame, labels: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Collect a ``(good, text)`` sample in deterministic order.

    Sizes are checked against the byte limit before any text is collected to the driver.
    """
    sample_key = xxhash64("doc_id", lit(training.seed)).alias("lot")
    sampled_labels = (
        labels.join(texts.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "good", sample_key)
        .orderBy("lot")
        .limit(training.max_documents)
    )
    with scratch_space(texts.sparkSession):
        candidates = materialize(
            texts.join(broadcast(sampled_labels), "doc_id")
            .groupBy("lot", "good")
            .agg(coalesce(F.max("text"), lit("")).alias("text"))
            .withColumn("size", octet_length("text"))
            .where(col("size") <= training.max_bytes)
        )
        sizes = candidates.select("lot", "size").toArrow().sort_by("lot")
        within_limit = (
            np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= training.max_bytes
        )
        max_sample_key = int(
            sizes["lot"].to_numpy()[within_limit].max(initial=-(2**63))
        )
        return candidates.where(col("lot") <= max_sample_key).toArrow().sort_by("lot")


def _descend(
    network: ByteNetwork,
    chunks: Chunks,
    labels: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train in place using Adam with decoupled weight decay and linear learning rate decay."""
    n_steps = min(
        training.max_steps, training.max_epochs * -(-len(labels) // training.batch_size)
    )
    moments = [(np.zeros(w.shape), np.zeros(w.shape)) for w in network.weights()]
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(labels), size=training.batch_size)
        n_chunks = np.diff(chunks.bounds)[batch]
        counts = np.minimum(n_chunks, training.chunks_per_step)
        text_idx, segment = element_positions(counts)
        # Stratified sampling: draw one chunk from each equal-sized segment of the text.
        position = (
            (segment + rng.random(len(segment))) / counts[text_idx] * n_chunks[text_idx]
        )
        chunk_idx = chunks.bounds[batch][text_idx] + position.astype(np.int64)
        gradients = network.gradients(
            chunks, chunk_idx, lengths_to_offsets(counts), labels[batch]
        )
        learning_rate = training.learning_rate * (1 - (step - 1) / n_steps)
        for weights, gradient, (mean, mean_sq) in zip(
            network.weights(), gradients, moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            direction = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (direction + training.weight_decay * weights)
