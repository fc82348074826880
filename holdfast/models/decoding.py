"""Batched next-token decoding."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from os.path import commonprefix

import numpy as np

from holdfast.operators.generation import GenerationSettings

# The constants of the SplitMix64 generator.
_STRIDE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_HISTORIES_PER_CALL = 32
_INITIAL_TOP_K = 512


def token_probabilities(logits: np.ndarray, settings: GenerationSettings) -> np.ndarray:
    """Return the next-token distribution for each row of logits. Ties go to the lower index.

    Sampling uses the temperature-scaled softmax over the smallest set of most likely tokens that reaches
    ``top_p``. Greedy decoding assigns probability 1 to the most likely token.
    """
    if not settings.do_sample:
        return (np.arange(logits.shape[1]) == logits.argmax(1, keepdims=True)).astype(
            float
        )
    weights = np.exp((logits - logits.max(1, keepdims=True)) / settings.temperature)
    order = np.argsort(-logits, axis=1, kind="stable")
    sorted_probs = np.take_along_axis(weights / weights.sum(1, keepdims=True), order, 1)
    sorted_probs[:, 1:] *= sorted_probs.cumsum(1)[:, :-1] < settings.top_p
    np.put_along_axis(weights, order, sorted_probs, 1)
    return weights / weights.sum(1, keepdims=True)


def draw(probabilities: np.ndarray, seeds: np.ndarray, step: int = 0) -> np.ndarray:
    """Sample one index with nonzero probability per row. The result depends only on the row, its seed and ``step``."""
    state = seeds.astype(np.uint64) + np.uint64((step + 1) * _STRIDE % 2**64)
    state = (state ^ (state >> 30)) * np.uint64(_FIRST_MIX)
    state = (state ^ (state >> 27)) * np.uint64(_SECOND_MIX)
    uniform = ((state ^ (state >> 31)) >> 12) / 2.0**52
    cumulative = probabilities.cumsum(1)
    return (cumulative > uniform[:, None] * cumulative[:, -1:]).argmax(1)


def sample_tokens(
    logits: np.ndarray, settings: GenerationSettings, seeds: np.ndarray, step: int
) -> np.ndarray:
    """Sample the same tokens as :func:`draw` on :func:`token_probabilities`, without an argsort of a large vocabulary.

    Sorting only the logit values is far cheaper and gives the ``top_p`` cutoff. Sampling is then restricted to the
    tokens at or above that cutoff.
    """
    if not settings.do_sample:
        return logits.argmax(1)
    (n_rows, n_cols), sorted_logits = logits.shape, np.sort(logits, axis=1)
    nucleus_sizes = _nucleus_sizes(sorted_logits, settings)
    cutoffs = sorted_logits[np.arange(n_rows), -nucleus_sizes]
    indices = np.flatnonzero(~(logits < cutoffs[:, None]))
    rows = indices // n_cols
    top_logits = logits.take(indices)
    offsets = indices.searchsorted(np.arange(n_rows + 1) * n_cols)
    weights = np.exp((top_logits - sorted_logits[:, -1][rows]) / settings.temperature)
    counts = np.diff(offsets)

    # If ties at the cutoff exceed the nucleus size, drop the tied tokens with the highest indices.
    tied = np.flatnonzero(top_logits == cutoffs[rows])
    reverse_rank = rows[tied].searchsorted(rows[tied], "right") - np.arange(len(tied))
    weights[tied[reverse_rank <= (counts - nucleus_sizes)[rows[tied]]]] = 0

    padded_weights = np.zeros((n_rows, counts.max()))
    padded_weights[np.arange(counts.max()) < counts[:, None]] = weights
    return indices[offsets[:-1] + draw(padded_weights, seeds, step)] % n_cols


def _nucleus_sizes(
    sorted_logits: np.ndarray, settings: GenerationSettings
) -> np.ndarray:
    """Count the most likely tokens needed to reach ``top_p``, for each row of logits in ascending order."""
    weights = np.subtract(sorted_logits, sorted_logits[:, -1:], dtype=float)
    weights /= settings.temperature
    totals = np.exp(weights, out=weights).sum(1, keepdims=True)
    for top_k in (_INITIAL_TOP_K, sorted_logits.shape[1]):
        below_top_p = (weights[:, ::-1][:, :top_k] / totals).cumsum(1) < settings.top_p
        if not below_top_p[:, -1].any():
            break
    return 1 + below_top_p[:, :-1].sum(1)


class NextTokenModel(ABC):
    """Base class for models that only score next tokens. Call an instance to generate from a batch of prompts."""

    end_of_text_id: int

    @abstractmethod
    def encode(self, prompt: str) -> list[int]:
        """Encode a prompt as token ids."""

    @abstractmethod
    def decode(self, ids: list[int]) -> str:
        """Decode generated ids into the text to append to a prompt, skipping special tokens."""

    @abstractmethod
    def candidates(self, histories: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate next-token ids and their logits, with one row per history."""

    def follow(
        self, histories: list[list[int]]
    ) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function that computes :meth:`candidates` for selected histories, which gain one id between calls.

        Override this if the model can cache state between decoding steps.
        """
        return lambda rows: self.candidates([histories[row] for row in rows])

    def follow_greedily(
        self, histories: list[list[int]]
    ) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Like :meth:`follow`, but only the top candidate is needed. Override this if the model can find it faster."""
        return self.follow(histories)

    def measure(self, context_ids: list[int], target_ids: list[int]) -> list[float]:
        """Return the token count, total loss, total entropy and top-1 hits of ``target_ids`` after ``context_ids``.

        A target that is not a candidate has infinite loss. Override this if the model can score a text in one pass.
        """
        totals = np.zeros(3)
        for start in range(0, len(target_ids), _HISTORIES_PER_CALL):
            targets = np.array(target_ids[start : start + _HISTORIES_PER_CALL])[:, None]
            ids, logits = self.candidates(
                [context_ids + target_ids[: start + i] for i in range(len(targets))]
            )
            log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            loss = -np.where(ids == targets, log_probs, -np.inf).max(axis=1).sum()
            is_correct = (
                np.take_along_axis(ids, logits.argmax(axis=1, keepdims=True), 1)
                == targets
            )
            totals += (
                loss,
                -(np.exp(log_probs) * np.nan_to_num(log_probs)).sum(),
                is_correct.sum(),
            )
        return [len(target_ids), *totals]

    def measure_all(self, texts: list[list[int]]) -> list[list[float]]:
        """Apply :meth:`measure` to all but the first id of each encoded text. Override this if the model can batch."""
        return [self.measure(ids[:1], ids[1:]) for ids in texts]

    def label_losses(
        self, prompts: list[str], labels: list[list[str]]
    ) -> list[list[float]]:
        """Return the loss of each label when appended to its prompt after a space.

        Override this if the model can score all labels in a single pass over the prompt.
        """

        def compute_losses(prompt: str, prompt_labels: list[str]) -> list[float]:
            sequences = [self.encode(f"{prompt} {label}") for label in prompt_labels]
            prefix_length = max(1, len(commonprefix([self.encode(prompt), *sequences])))
            return [
                self.measure(ids[:prefix_length], ids[prefix_length:])[1]
                for ids in sequences
            ]

        return list(map(compute_losses, prompts, labels))

    def new_ids(
        self, prompts: list[list[int]], settings: GenerationSettings, seeds: list[int]
    ) -> list[list[int]]:
        """Generate continuation ids for each encoded prompt, including the end-of-text token if it is reached."""
        histories = [list(prompt) for prompt in prompts]
        get_candidates = (
            self.follow(histories)
            if settings.do_sample
            else self.follow_greedily(histories)
        )
        unfinished = np.arange(len(prompts))
        row_seeds = np.array(seeds, np.int64)
        for step in range(settings.max_new_tokens):
            if not len(unfinished):
                break
            ids, logits = get_candidates(unfinished)
            sampled_indices = sample_tokens(
                logits, settings, row_seeds[unfinished], step
            )
            next_ids = ids[np.arange(len(sampled_indices)), sampled_indices]
            for row, token_id in zip(unfinished, next_ids.tolist()):
                histories[row].append(token_id)
            unfinished = unfinished[next_ids != self.end_of_text_id]
        return [history[len(prompt) :] for history, prompt in zip(histories, prompts)]

    def __call__(
        self, prompts: list[str], settings: GenerationSettings, seeds: list[int]
    ) -> list[str]:
        return [
            self.decode(ids)
            for ids in self.new_ids(
                [self.encode(text) for text in prompts], settings, seeds
            )
        ]
