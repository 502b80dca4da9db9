"""Vectorized scoring and training for a byte-level context-mixing model (Mahoney 2005).

A *gram* is a byte and the preceding ``ORDER`` bytes, packed into one integer with the oldest byte
least significant. Each of the byte's eight bits is predicted at every context length from a pair of
counts in a hash table. A mixer takes a weighted sum of the logits, with the weights selected by a
gate based on the counts of the longest contexts. An adaptive probability map (APM) refines the sum.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sensorlake.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    sliding_uint64,
    lower_case,
    mix64,
    text_bytes,
)

ORDER = 4
CONTEXTS = ORDER + 1

# Sentinel that never occurs in UTF-8. It terminates each text and pads its initial context.
END_BYTE = 0xFF

# Each table slot packs two 16-bit counts; larger counts are scaled down proportionally.
MAX_COUNT = 0xFFFF
PRIOR_COUNT = np.float32(0.2)

# The gate buckets the total count of each of the GATED_CONTEXTS longest contexts at these thresholds.
COUNT_THRESHOLDS = (1, 4, 64)
GATED_CONTEXTS = 3
GATES = (len(COUNT_THRESHOLDS) + 1) ** GATED_CONTEXTS

# For each bit prefix, the APM stores a correction at every integer logit up to this magnitude.
MAP_LOGIT_LIMIT = 12
MAP_KNOTS = 2 * MAP_LOGIT_LIMIT + 2

GRAMS_PER_STEP = 256
MIXER_RATE, MAP_RATE = 0.05, 0.02
GRAMS_PER_BATCH = 4096


class Mixer(NamedTuple):
    """Model parameters: mixing ``weights`` per context and gate, and the APM ``corrections``."""

    weights: np.ndarray
    corrections: np.ndarray


class _MixerInputs(NamedTuple):
    """Per-bit inputs: the target bit, its prefix within the byte, context logits and gate index."""

    bits: np.ndarray
    prefixes: np.ndarray
    logits: np.ndarray
    gates: np.ndarray


def init_mixer() -> Mixer:
    """Return a mixer with uniform context weights and zero APM corrections."""
    weights = np.full((CONTEXTS, GATES), 1 / CONTEXTS, np.float32)
    return Mixer(weights, np.zeros(256 * MAP_KNOTS, np.float32))


def text_grams(texts: pa.Array) -> RaggedArray:
    """Return a gram for each byte and end-of-text marker, with ASCII letters lowercased."""
    data, bounds = lower_case(text_bytes(texts))
    padded = np.insert(data, np.repeat(bounds, ORDER), END_BYTE)
    ends = bounds[1:] + ORDER * np.arange(len(texts))
    is_gram_start = np.ones(len(padded), bool)
    is_gram_start[ends[:, None] + np.arange(1, ORDER)] = False
    is_gram_start[-ORDER:] = False
    grams = sliding_uint64(padded)[is_gram_start]
    grams &= np.uint64((1 << 8 * CONTEXTS) - 1)
    return RaggedArray(grams.view(np.int64), sizes_to_bounds(np.diff(bounds) + 1))


def hash_bit_contexts(
    grams: np.ndarray, table_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the value, prefix and per-context table slots for each bit of each gram's last byte."""
    sentinel_prefixed = (grams[:, None] >> 8 * ORDER) | 256
    partial_bytes = sentinel_prefixed >> np.arange(7, -1, -1)
    lengths = np.arange(CONTEXTS)[:, None]
    contexts = (grams & ((1 << 8 * ORDER) - 1)) >> 8 * (ORDER - lengths)
    hashes = mix64((contexts * CONTEXTS + lengths).view(np.uint64)).view(np.int64)
    slots = (hashes[:, :, None] + (partial_bytes >> 1)) & (table_size - 1)
    return (
        (partial_bytes & 1).ravel(),
        (partial_bytes >> 1).ravel(),
        slots.reshape(CONTEXTS, -1),
    )


def compute_gram_costs(
    grams: np.ndarray, count_table: np.ndarray, mixer: Mixer
) -> np.ndarray:
    """Return the negative log-likelihood of each gram's last byte, in bits."""
    costs = np.empty(len(grams))
    for start in range(0, len(grams), GRAMS_PER_BATCH):
        batch = slice(start, start + GRAMS_PER_BATCH)
        inputs = _build_mixer_inputs(grams[batch], count_table, leave_out=False)
        mixed_logits = _mix_logits(inputs, mixer)
        refined_logits = mixed_logits + _interpolate_corrections(
            *_locate_knots(inputs, mixed_logits), mixer
        )
        neg_margins = np.where(inputs.bits, -refined_logits, refined_logits)
        nats = np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
        costs[batch] = nats.reshape(-1, 8).sum(axis=1, dtype=float) / np.log(2)
    return costs


def train_mixer_online(
    grams: np.ndarray, counts: np.ndarray, count_table: np.ndarray, initial_mixer: Mixer
) -> Mixer:
    """Train the mixer weights and APM corrections with mini-batch AdaGrad.

    The count table already includes these grams, so each bit's own count is excluded
    (leave-one-out). Otherwise the mixer would overweight long contexts and generalize poorly.
    """
    mixer = Mixer(initial_mixer.weights.copy(), initial_mixer.corrections.copy())
    grad_sq_sums = [np.ones(params.shape) for params in mixer]
    order = np.argsort(mix64(grams.view(np.uint64)))
    for batch in np.split(order, range(GRAMS_PER_STEP, len(order), GRAMS_PER_STEP)):
        inputs, sample_weights = _build_mixer_inputs(
            grams[batch], count_table, leave_out=True
        ), np.repeat(counts[batch], 8)
        mixed_logits = _mix_logits(inputs, mixer)
        knots, fractions = _locate_knots(inputs, mixed_logits)

        error = sample_weights * (_sigmoid(mixed_logits) - inputs.bits)
        weight_grads = [
            np.bincount(inputs.gates, error * logit, GATES) for logit in inputs.logits
        ]
        error = sample_weights * (
            _sigmoid(mixed_logits + _interpolate_corrections(knots, fractions, mixer))
            - inputs.bits
        )
        correction_grads = np.bincount(
            np.concatenate([knots, knots + 1]),
            np.concatenate([error * (1 - fractions), error * fractions]),
            len(mixer.corrections),
        )
        grads = (np.array(weight_grads), correction_grads)
        learning_rates = (MIXER_RATE, MAP_RATE)
        for params, grad, grad_sq_sum, learning_rate in zip(
            mixer, grads, grad_sq_sums, learning_rates
        ):
            grad_sq_sum += grad**2
            params -= learning_rate * grad / np.sqrt(grad_sq_sum)
    return mixer


def _build_mixer_inputs(
    grams: np.ndarray, count_table: np.ndarray, leave_out: bool
) -> _MixerInputs:
    bits, prefixes, slots = hash_bit_contexts(grams, len(count_table))
    packed = count_table[slots]
    bits = bits.astype(bool)
    zero_counts = (packed >> 16).astype(np.float32)
    one_counts = (packed & MAX_COUNT).astype(np.float32)
    if leave_out:
        zero_counts = np.maximum(zero_counts - ~bits, 0)
        one_counts = np.maximum(one_counts - bits, 0)
    gates = np.zeros(len(bits), np.uint8)
    for total_counts in zero_counts[-GATED_CONTEXTS:] + one_counts[-GATED_CONTEXTS:]:
        gates *= len(COUNT_THRESHOLDS) + 1
        for threshold in COUNT_THRESHOLDS:
            gates += total_counts >= threshold
    logits = np.log((one_counts + PRIOR_COUNT) / (zero_counts + PRIOR_COUNT))
    return _MixerInputs(bits, prefixes, logits, gates)


def _mix_logits(inputs: _MixerInputs, mixer: Mixer) -> np.ndarray:
    return (mixer.weights.take(inputs.gates, axis=1) * inputs.logits).sum(axis=0)


def _locate_knots(
    inputs: _MixerInputs, mixed_logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each logit's lower APM knot index and its interpolation fraction towards the next."""
    positions = (
        np.clip(mixed_logits, -MAP_LOGIT_LIMIT, MAP_LOGIT_LIMIT) + MAP_LOGIT_LIMIT
    )
    lower_knots = np.floor(positions)
    return (
        inputs.prefixes * MAP_KNOTS + lower_knots.astype(np.int64),
        positions - lower_knots,
    )


def _interpolate_corrections(
    knots: np.ndarray, fractions: np.ndarray, mixer: Mixer
) -> np.ndarray:
    return (
        mixer.corrections[knots] * (1 - fractions)
        + mixer.corrections[knots + 1] * fractions
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(float))
