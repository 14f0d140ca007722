"""A convolutional text classifier in NumPy (Kim, EMNLP 2014), using hashed word embeddings.

A word's vector is the sum of three rows of one embedding table: two hashes of the word, which
limits the effect of a single collision, and one hash of its stem, which covers unseen
inflections. Filters of several widths are convolved over the whole text, followed by global max
pooling and a logistic output unit.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallywing.llm.arrays import (
    TokenizedBlock,
    as_bytes,
    expand_counts,
    flatten_to_bytes,
    hash_all,
    find_runs,
    split_words,
)

HASHES_PER_WORD = 3
STEM_CHARS = 4

_POSITIONS_PER_STEP = 1 << 15

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class NetworkConfig(NamedTuple):
    """Architecture and training hyperparameters."""

    buckets: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 4
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.02
    initial_noise: float = 0.1
    word_dropout: float = 0.05
    seed: int = 0


class Network(NamedTuple):
    """Trained weights. Filters narrower than the widest are padded with zeros."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def hash_words(texts: pa.Array, num_buckets: int) -> tuple[TokenizedBlock, np.ndarray]:
    """Tokenize on punctuation and whitespace, and hash each distinct word to its embedding rows."""
    data, offsets = flatten_to_bytes(texts)
    cleaned = pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE))
    words = split_words(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), cleaned)
    )
    lowercased = pc.utf8_lower(words.vocabulary)
    stems = pc.utf8_slice_codeunits(lowercased, 0, STEM_CHARS).dictionary_encode()
    word_hashes = hash_all(as_bytes(lowercased))
    stem_hashes = hash_all(b" " + stem for stem in as_bytes(stems.dictionary))[
        stems.indices.to_numpy()
    ]
    hashes = np.stack([word_hashes, word_hashes >> 32, stem_hashes], axis=1)
    return words, (hashes % np.uint64(num_buckets)).astype(np.int32)


def _embed(network: Network, hashes: np.ndarray) -> np.ndarray:
    return sum(network.embeddings.take(column, axis=0) for column in hashes.T)


def _build_windows(
    network: Network, vectors: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Concatenate the embedded texts into one sequence, with zero padding between them.

    Returns a sliding window view, the start offset of each text and the position of each word.
    """
    dimensions = vectors.shape[1]
    width = network.filters.shape[1] // dimensions
    starts = np.cumsum(counts + width) - (counts + width)
    text_indices, word_offsets = expand_counts(counts)
    positions = starts[text_indices] + width + word_offsets
    padded = np.zeros(
        (len(vectors) + width * (len(counts) + 1) - 1, dimensions), vectors.dtype
    )
    padded[positions] = vectors
    windows = sliding_window_view(padded.ravel(), width * dimensions)[::dimensions]
    return windows, starts, positions


def _classify_pooled(
    network: Network, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled + network.filter_bias, 0)
    logits = (hidden @ network.output + network.output_bias).astype(np.float64)
    return 1 / (1 + np.exp(-logits.clip(-30, 30))), hidden


def predict(network: Network, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    words, hashes = hash_words(texts, len(network.embeddings))
    vectors = _embed(network, hashes).take(words.codes, axis=0)
    windows, starts, _ = _build_windows(network, vectors, words.counts)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(starts, append=len(windows))
    )
    pooled = np.full((len(texts), len(network.filters)), -np.inf, vectors.dtype)
    for offset in range(0, len(windows), _POSITIONS_PER_STEP):
        chunk = slice(offset, offset + _POSITIONS_PER_STEP)
        feature_maps, (run_starts, _) = network.filters @ windows[
            chunk
        ].copy().T, find_runs(text_indices[chunk])
        rows = text_indices[chunk][run_starts]
        pooled[rows] = np.maximum(
            pooled[rows], np.maximum.reduceat(feature_maps, run_starts, axis=1).T
        )
    return _classify_pooled(network, pooled)[0]


def gradients(
    network: Network,
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, Network]:
    """Return the indices of the affected embedding rows and the gradient of the weighted log loss.

    The backward pass only goes through the window that max pooling selected for each filter.
    """
    hashes = np.concatenate(examples)
    counts = np.array([len(example) for example in examples])
    windows, starts, positions = _build_windows(
        network, _embed(network, hashes), counts
    )
    feature_maps = network.filters @ windows.copy().T
    max_indices = np.stack(
        [part.argmax(axis=1) for part in np.split(feature_maps, starts[1:], axis=1)]
    )
    max_indices += starts[:, None]
    scores, hidden = _classify_pooled(
        network, feature_maps[np.arange(len(feature_maps)), max_indices]
    )
    logit_grad = ((scores - labels) * weights).astype(hidden.dtype)
    pooled_grad = logit_grad[:, None] * network.output * (hidden > 0)

    dimensions = network.embeddings.shape[1]
    width = windows.shape[1] // dimensions
    position_to_word = np.full(len(windows) + width, -1)
    position_to_word[positions] = np.arange(len(positions))
    word_indices = position_to_word[max_indices[:, :, None] + np.arange(width)].ravel()
    word_grad = (pooled_grad[:, :, None] * network.filters).reshape(-1, dimensions)[
        word_indices >= 0
    ]
    rows, inverse = np.unique(
        hashes[word_indices[word_indices >= 0]].ravel(), return_inverse=True
    )
    embedding_grad = np.zeros((len(rows), dimensions), hidden.dtype)
    np.add.at(embedding_grad, inverse, np.repeat(word_grad, HASHES_PER_WORD, axis=0))
    return rows, Network(
        embedding_grad,
        np.einsum("tf,tfw->fw", pooled_grad, windows[max_indices]),
        pooled_grad.sum(axis=0),
        logit_grad @ hidden,
        logit_grad.sum(keepdims=True),
    )


def _compute_bucket_scores(doc_counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Score how strongly each bucket predicts label 1, from 0 (at most the base rate) to 1.

    Uses the Wilson lower bound on the positive rate among the texts containing the bucket, so
    a word seen only once or twice gets a low score.
    """
    z, total = 3.0, doc_counts.sum(axis=0)
    margin = z * np.sqrt(doc_counts[0] * doc_counts[1] / total.clip(1) + z * z / 4)
    lower_bound = (doc_counts[1] + z * z / 2 - margin) / (total + z * z)
    return ((lower_bound - base_rate) / max(1 - base_rate, 1e-6)).clip(0)


def _init_network(
    config: NetworkConfig, prior: float, rng: np.random.Generator
) -> tuple[Network, np.ndarray]:
    """Return a network that always predicts `prior`, and a mask of its trainable filter weights."""
    widths = np.repeat(config.widths, config.filters_per_width)
    mask = (
        np.arange(widths.max() * config.dimensions)
        < widths[:, None] * config.dimensions
    )
    filters = (
        rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=1, keepdims=True))
    )
    network = Network(
        np.zeros((config.buckets, config.dimensions), np.float32),
        filters.astype(np.float32),
        np.zeros(len(widths), np.float32),
        np.zeros(len(widths), np.float32),
        np.array([np.log(prior / (1 - prior))], np.float32),
    )
    return network, mask


def train(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    config: NetworkConfig,
) -> Network:
    """Train a network on texts given as word hashes, using Adam (Adagrad for the embeddings).

    Max pooling only passes gradients to the selected windows, so a rare but predictive word in a
    long text can be slow to learn. One embedding dimension is therefore initialized to the bucket
    score. The others get noise proportional to the bucket's frequency, so unseen words stay
    neutral. Unless both labels are present, the network always predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(config.seed)
    network, mask = _init_network(
        config, (labels @ weights + 0.1) / (weights.sum() + 1), rng
    )
    if len(set(labels)) < 2:
        return network
    doc_counts = np.zeros((2, config.buckets), np.float32)
    for example, label in zip(examples, labels):
        doc_counts[label, example.ravel()] += 1
    rng.standard_normal(dtype=np.float32, out=network.embeddings)
    network.embeddings[:] *= (
        config.initial_noise * doc_counts.sum(axis=0)[:, None] / len(examples)
    )
    network.embeddings[:, 0] = _compute_bucket_scores(doc_counts, labels.mean())
    weights = weights / weights.mean()
    squared_grad_sums = np.full(config.buckets, 1e-2, np.float32)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network[1:]]
    num_batches = -(-len(examples) // config.batch_size)
    epochs = max(config.epochs, -(-config.min_steps // num_batches))
    batches = [
        batch
        for _ in range(epochs)
        for batch in np.array_split(rng.permutation(len(examples)), num_batches)
    ]
    for step, batch in enumerate(batches, 1):
        dropout_examples = [
            examples[i][rng.random(len(examples[i])) >= config.word_dropout]
            for i in batch
        ]
        rows, grads = gradients(
            network, dropout_examples, labels[batch], weights[batch] / len(batch)
        )
        squared_grad_sums[rows] += (grads.embeddings**2).sum(axis=1)
        embedding_lr = config.embedding_rate / np.sqrt(squared_grad_sums[rows, None])
        network.embeddings[rows] -= embedding_lr * grads.embeddings
        lr = config.learning_rate * (1 - (step - 1) / len(batches))
        lr *= np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for param, grad, (first_moment, second_moment) in zip(
            network[1:], grads[1:], moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        network.filters[~mask] = 0
    return network
