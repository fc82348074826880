"""Log-linear next-token models that are stored as tables and condition on the full context.

A row ``(run, scope, source, token, weight)`` adds ``weight / 100`` to a token's logit. A ``bias`` row always applies,
a ``last`` row applies if ``source`` is the previous token, and a ``seen`` row if it occurs anywhere in the context.
Probabilities are the softmax over the run's whole vocabulary.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, islice
from math import ceil
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode

from holdfast.errors import InputError, require_columns, require_empty
from holdfast.functions.words import counts_to_offsets
from holdfast.models.by_run import MAX_BROADCAST_BYTES, CheckpointTable
from holdfast.models.checkpoints import continued, with_batching
from holdfast.models.decoding import NextTokenModel
from holdfast.models.subwords import SubwordTokenizer, validate_tokenizer_files
from holdfast.models.vocabularies import END_OF_TEXT_ID
from holdfast.operators.generation import GenerationSettings

WEIGHT_PER_LOGIT = 100
_WEIGHT_COLUMNS = ["run", "scope", "source", "token", "weight"]
_LOGITS_PER_STEP = 1 << 16
_PLACES_PER_STEP = 1 << 12
_SHORTEST_LANE = 6
_ROWS_PER_CALL = 64
_BYTES_PER_CALL = 1 << 20
# Partial softmax over a subset of tokens: the most likely token, its summed weights, sum(exp(x)) and sum(x * exp(x)),
# where x is each logit minus the subset's maximum.
_PART = np.dtype(
    [("best", np.int64), ("top", float), ("odds", float), ("odds_by_logs", float)]
)
# Lookup table of a token's probability relative to the top token, indexed by the integer gap between their summed
# weights. The last entries are 0, because exp(-746) underflows a double.
_ODDS_BY_GAP = np.exp(np.arange(746 * WEIGHT_PER_LOGIT + 1) / -WEIGHT_PER_LOGIT)


class _Weights:
    """A sparse weight matrix with a row for each of ``size`` source tokens. Weights are integers, so sums are exact."""

    def __init__(
        self, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray, size: int
    ):
        self._cells, inverse = np.unique(
            sources.astype(np.int64) * size + targets, return_inverse=True
        )
        self._size, self._weights = size, np.zeros(len(self._cells))
        np.add.at(self._weights, inverse, weights.astype(np.int64).astype(float))
        sources, self.targets = np.divmod(self._cells, size)
        self._bounds = counts_to_offsets(np.bincount(sources, minlength=size))

    def of(self, tokens: np.ndarray) -> "_Weights":
        """Select the columns for ``tokens``, which must be in ascending order."""
        mask = np.isin(self.targets, tokens)
        columns = tokens.searchsorted(self.targets[mask])
        return _Weights(
            self._cells[mask] // self._size, columns, self._weights[mask], self._size
        )

    def between(self, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Look up the weight of each (source, target) pair, defaulting to 0."""
        flat_indices = sources * self._size + targets
        if not len(self._cells):
            return np.zeros_like(flat_indices)
        positions = self._cells[:-1].searchsorted(flat_indices)
        return np.where(
            self._cells[positions] == flat_indices, self._weights[positions], 0
        )

    def add_to(self, sums: np.ndarray, sources: np.ndarray, rows: np.ndarray) -> None:
        """Add the weights of each source to its row of ``sums``, in place."""
        starts = self._bounds[sources]
        counts = self._bounds[sources + 1] - starts
        entries = np.repeat(
            starts - counts_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        flat_indices = np.repeat(rows * sums.shape[-1], counts) + self.targets[entries]
        np.add.at(sums.reshape(-1), flat_indices, self._weights[entries])


class TableModel(NextTokenModel):
    """One run's weights, loaded within a task as sparse matrices indexed by source token.

    Tokens targeted by a ``seen`` weight (*moving* tokens) depend on the full context. The others (*steady* tokens)
    depend only on the previous token, so their partial softmax is cached as one ``_PART`` record per previous token.
    """

    end_of_text_id = END_OF_TEXT_ID

    def __init__(self, checkpoint: pa.Table):
        self._subwords = SubwordTokenizer(
            checkpoint["tokenizer_json"].drop_null()[0].as_py()
        )
        tokens = pa.array(sorted(self._subwords.ids, key=self._subwords.ids.get))
        self._size = len(tokens)
        self._bias = np.zeros(len(tokens))

        def load_weights(scope: str) -> _Weights:
            rows = checkpoint.filter(pc.field("scope") == scope)
            sources, targets = (
                pc.index_in(rows[name], tokens).fill_null(0).to_numpy()
                for name in ("source", "token")
            )
            return _Weights(sources, targets, rows["weight"].to_numpy(), self._size)

        load_weights("bias").add_to(self._bias, np.zeros(1, int), np.zeros(1, int))
        self._last = load_weights("last")
        seen_weights = load_weights("seen")
        # Always include the end-of-text token so that the moving set is never empty.
        self._moving = np.union1d(seen_weights.targets, [END_OF_TEXT_ID])
        self._steady = np.setdiff1d(np.arange(self._size), self._moving)
        self._column_of = self._moving[:-1].searchsorted(np.arange(self._size))
        self._seen = seen_weights.of(self._moving)
        self._last_of_moving, self._last_of_steady = self._last.of(
            self._moving
        ), self._last.of(self._steady)
        self._steady_parts = np.zeros(self._size, _PART)

    def encode(self, prompt: str) -> list[int]:
        return self._subwords.encode(prompt)

    def decode(self, ids: list[int]) -> str:
        return self._subwords.decode(ids)

    def candidates(self, histories: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return self.follow(histories)(np.arange(len(histories)))

    def follow(
        self, histories: list[list[int]]
    ) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        advance = self._carry(histories)

        def get_candidates(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sums = np.tile(self._bias, (len(rows), 1))
            prev_ids, sums[:, self._moving] = advance(rows)
            self._last.add_to(sums, prev_ids, np.arange(len(rows)))
            sums /= WEIGHT_PER_LOGIT
            return np.broadcast_to(np.arange(self._size), sums.shape), sums

        return get_candidates

    def follow_greedily(
        self, histories: list[list[int]]
    ) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Restrict the candidates to the top moving token and the top steady token, ordered by id."""
        if not len(self._steady):
            return self.follow(histories)
        advance = self._carry(histories)

        def get_candidates(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            prev_ids, sums = advance(rows)
            self._last_of_moving.add_to(sums, prev_ids, np.arange(len(rows)))
            steady_stats = self._steady_part(prev_ids)
            ids = np.column_stack(
                [self._moving[sums.argmax(axis=1)], steady_stats["best"]]
            )
            logits = (
                np.column_stack([sums.max(axis=1), steady_stats["top"]])
                / WEIGHT_PER_LOGIT
            )
            return np.sort(ids), np.take_along_axis(logits, ids.argsort(), 1)

        return get_candidates

    def measure(self, context_ids: list[int], target_ids: list[int]) -> list[float]:
        return self._measure([context_ids], [[target_ids]])[0].tolist()

    def measure_all(self, texts: list[list[int]]) -> list[list[float]]:
        """Score a batch of texts, scoring their common prefix (such as a prompt template) only once."""
        prefix = commonprefix([ids[:-1] for ids in texts]) if len(texts) > 1 else []
        if len(prefix) < 2:
            return self._measure(
                [ids[:1] for ids in texts], [[ids[1:]] for ids in texts]
            ).tolist()
        metrics = self._measure(
            [prefix[:1], prefix], [[prefix[1:]], [ids[len(prefix) :] for ids in texts]]
        )
        return (metrics[0] + metrics[1:]).tolist()

    def label_losses(
        self, prompts: list[str], labels: list[list[str]]
    ) -> list[list[float]]:
        """Compute label losses, processing each prompt once. This is safe because a space always starts a new token."""
        label_ids = {
            label: self.encode(f" {label}")[1:]
            for label in set(chain.from_iterable(labels))
        }
        suffixes = [
            [label_ids[label] for label in prompt_labels] for prompt_labels in labels
        ]
        losses = iter(
            self._measure(list(map(self.encode, prompts)), suffixes)[:, 1].tolist()
        )
        return [list(islice(losses, len(prompt_labels))) for prompt_labels in labels]

    def _measure(
        self, histories: list[list[int]], suffixes: list[list[list[int]]]
    ) -> np.ndarray:
        """Return a row of :meth:`measure` metrics per suffix of each history. No history or suffix may be empty."""
        history_idx = np.repeat(np.arange(len(histories)), list(map(len, suffixes)))
        target_ids, suffix_idx = _flatten_ids(list(chain.from_iterable(suffixes)))
        suffix_starts = np.flatnonzero(np.diff(suffix_idx, prepend=-1))
        prev_ids = np.roll(target_ids, 1)
        prev_ids[suffix_starts] = np.array([ids[-1] for ids in histories])[history_idx]

        seen, context_sums = self._read(histories)
        new_positions = np.sort(
            np.unique(suffix_idx * self._size + prev_ids, return_index=True)[1]
        )
        new_positions = new_positions[
            ~seen[history_idx[suffix_idx[new_positions]], prev_ids[new_positions]]
        ]
        del suffix_idx

        moving_stats = np.empty(len(target_ids), _PART)
        target_sums = np.empty(len(target_ids))
        for batch, sums in self._running_sums(
            prev_ids, new_positions, suffix_starts, context_sums[history_idx]
        ):
            self._last_of_moving.add_to(
                sums, prev_ids[batch], rows := np.arange(len(sums))
            )
            target_sums[batch] = sums[rows, self._column_of[target_ids[batch]]]
            moving_stats[batch] = _softmax_part(sums, self._moving)

        totals = np.zeros((3, len(suffix_starts)))
        for start in range(0, len(target_ids), _PLACES_PER_STEP):
            batch = slice(start, min(start + _PLACES_PER_STEP, len(target_ids)))
            suffix_idx = (
                suffix_starts.searchsorted(np.arange(start, batch.stop), "right") - 1
            )
            scores = self._score(
                moving_stats[batch],
                target_sums[batch],
                prev_ids[batch],
                target_ids[batch],
            )
            for total, score in zip(totals, scores):
                np.add.at(total, suffix_idx, score.astype(float))
        return np.column_stack(
            [np.diff(suffix_starts, append=len(target_ids)), *totals]
        )

    def _carry(
        self, histories: list[list[int]]
    ) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function that gives the last id and the :meth:`_read` sums of selected histories as they grow.

        The ``seen`` weights are accumulated incrementally, so the cost of a step is independent of prompt length.
        """
        seen, running_sums = self._read(histories)

        def advance(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            prev_ids = np.array([histories[row][-1] for row in rows.tolist()])
            is_new = ~seen[rows, prev_ids]
            seen[rows, prev_ids] = True
            self._seen.add_to(running_sums, prev_ids[is_new], rows[is_new])
            return prev_ids, running_sums[rows]

        return advance

    def _read(self, histories: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Return each history's seen-token mask and the moving tokens' summed ``bias`` and ``seen`` weights."""
        ids, rows = _flatten_ids(histories)
        seen = np.zeros((len(histories), self._size), bool)
        seen[rows, ids] = True
        rows, ids = np.divmod(np.flatnonzero(seen), self._size)
        self._seen.add_to(
            sums := np.tile(self._bias[self._moving], (len(histories), 1)), ids, rows
        )
        return seen, sums

    def _running_sums(
        self,
        prev_ids: np.ndarray,
        new: np.ndarray,
        suffix_starts: np.ndarray,
        context_sums: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each position's ``context_sums`` plus the weights of its suffix's new ids so far, in bounded batches.

        The concatenated suffixes are split into contiguous lanes that advance in lockstep. A batch holds one position
        per lane, so a step only updates the few sums that its newly seen ids have weights for.
        """
        lane_length = max(
            _SHORTEST_LANE,
            ceil(len(prev_ids) / (1 + _LOGITS_PER_STEP // context_sums.shape[1])),
        )
        lane_starts = np.arange(0, len(prev_ids), lane_length)
        # A newly seen id contributes to the initial sums of every later lane that its suffix spans.
        last_lanes = (np.append(suffix_starts[1:], len(prev_ids)) - 1) // lane_length
        sums, expired = np.zeros((2, len(lane_starts) + 1, context_sums.shape[1]))
        for new_idx in np.array_split(new, 1 + len(new) // _PLACES_PER_STEP):
            self._seen.add_to(sums, prev_ids[new_idx], new_idx // lane_length + 1)
            self._seen.add_to(
                expired,
                prev_ids[new_idx],
                last_lanes[suffix_starts.searchsorted(new_idx, "right") - 1] + 1,
            )
        sums -= expired
        _accumulate(sums)
        sums[:-1] += context_sums[suffix_starts.searchsorted(lane_starts, "right") - 1]

        (first_lanes, first_steps), is_new = np.divmod(
            suffix_starts, lane_length
        ), np.zeros(len(prev_ids), bool)
        is_new[new] = True
        for step in range(min(lane_length, len(prev_ids))):
            batch = slice(step, None, lane_length)
            ids = prev_ids[batch]
            new_idx = np.flatnonzero(is_new[batch])
            is_starting = first_steps == step
            sums[first_lanes[is_starting]] = context_sums[is_starting]
            self._seen.add_to(sums, ids[new_idx], new_idx)
            yield batch, sums[: len(ids)].copy()

    def _score(
        self,
        moving_stats: np.ndarray,
        target_sums: np.ndarray,
        prev_ids: np.ndarray,
        targets: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compute each position's loss, entropy and top-1 correctness, given the moving tokens' partial softmax."""
        is_steady = self._moving[self._column_of[targets]] != targets
        target_sums[is_steady] = self._bias[targets[is_steady]] + self._last.between(
            prev_ids[is_steady], targets[is_steady]
        )
        stats = (
            _merge_softmax_parts(moving_stats, self._steady_part(prev_ids))
            if len(self._steady)
            else moving_stats
        )
        log_sum_exp = np.log(stats["odds"])
        loss = log_sum_exp - (target_sums - stats["top"]) / WEIGHT_PER_LOGIT
        return (
            loss,
            log_sum_exp - stats["odds_by_logs"] / stats["odds"],
            stats["best"] == targets,
        )

    def _steady_part(self, prev_ids: np.ndarray) -> np.ndarray:
        """Return the steady tokens' partial softmax after each of ``prev_ids``. Zero ``odds`` marks a cache miss."""
        uncached = np.unique(prev_ids[self._steady_parts["odds"][prev_ids] == 0])
        step = 1 + _LOGITS_PER_STEP // self._size
        for sources in (
            uncached[start : start + step] for start in range(0, len(uncached), step)
        ):
            sums = np.tile(self._bias[self._steady], (len(sources), 1))
            self._last_of_steady.add_to(sums, sources, np.arange(len(sources)))
            self._steady_parts[sources] = _softmax_part(sums, self._steady)
        return self._steady_parts.take(prev_ids)


class TableCheckpoints:
    """Checkpoints stored in a weights table, each with its own tokenizer file. Supports generation and scoring."""

    runs_per_pass = 8

    def __init__(
        self,
        weights: DataFrame,
        tokenizers: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        calls_per_commit: int = 1_000_000,
    ):
        weights = require_columns(weights, _WEIGHT_COLUMNS, "model weights").select(
            _WEIGHT_COLUMNS
        )
        runs_df = weights.select("run").distinct()
        files_df = validate_tokenizer_files(tokenizers)
        require_empty(
            runs_df.join(files_df, "run", "left_anti"),
            InputError,
            "checkpoints without a tokenizer",
        )
        checkpoints_df = weights.unionByName(
            files_df.join(runs_df, "run"), allowMissingColumns=True
        )
        self._table = CheckpointTable(checkpoints_df, TableModel, max_broadcast_bytes)
        self.runs, self.versions, self.calls_per_commit = (
            self._table.runs,
            self._table.versions,
            calls_per_commit,
        )

    def continue_prompts(
        self, requests: DataFrame, runs: Sequence[str], settings: GenerationSettings
    ) -> DataFrame:
        return continued(self.apply_models, requests, runs, settings)

    def apply_models(
        self,
        requests: DataFrame,
        runs: Sequence[str],
        compute: Callable[..., pa.Array],
        inputs: Sequence[Column | str],
        kind: str,
    ) -> DataFrame:
        exploded_df = requests.withColumn("run", explode("runs")).drop("runs")
        batched_compute = with_batching(
            partial(_compute_with_byte_limit, compute), _ROWS_PER_CALL
        )
        return self._table.apply(exploded_df, "run", batched_compute, inputs, kind)


def _compute_with_byte_limit(
    compute: Callable[..., pa.Array], model: TableModel, *columns: pa.Array
) -> pa.Array:
    """Call ``compute(model, *columns)``, halving the batch until it fits ``_BYTES_PER_CALL`` or has a single row."""
    if (n_rows := len(columns[0])) == 1 or sum(
        column.nbytes for column in columns
    ) <= _BYTES_PER_CALL:
        return compute(model, *columns)
    return with_batching(partial(_compute_with_byte_limit, compute), (n_rows + 1) // 2)(
        model, *columns
    )


def _softmax_part(sums: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute the partial softmax over ``tokens`` for each row of their summed weights. Overwrites ``sums``."""
    stats = np.empty(len(sums), _PART)
    top_idx = sums.argmax(axis=1)
    stats["best"], stats["top"] = tokens[top_idx], sums[np.arange(len(sums)), top_idx]
    gaps = np.subtract(stats["top"][:, None], sums, out=sums).clip(
        0, len(_ODDS_BY_GAP) - 1, out=sums
    )
    odds = _ODDS_BY_GAP[gaps.astype(np.intp)]
    stats["odds"], stats["odds_by_logs"] = (
        odds.sum(axis=1),
        np.einsum("ij,ij->i", odds, gaps) / -WEIGHT_PER_LOGIT,
    )
    return stats


def _merge_softmax_parts(stats: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two partial softmaxes row by row. Ties for the top token go to the smaller id."""
    merged = np.zeros(len(stats), _PART)
    is_best = (stats["top"] > other["top"]) | (
        (stats["top"] == other["top"]) & (stats["best"] < other["best"])
    )
    merged["best"], merged["top"] = np.where(
        is_best, stats["best"], other["best"]
    ), np.maximum(stats["top"], other["top"])
    for part in (stats, other):
        scale = np.exp(shift := (part["top"] - merged["top"]) / WEIGHT_PER_LOGIT)
        merged["odds"] += scale * part["odds"]
        merged["odds_by_logs"] += scale * (part["odds_by_logs"] + shift * part["odds"])
    return merged


def _flatten_ids(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids as one flat array, along with the index of each id's source sequence."""
    sequence_idx = np.repeat(np.arange(len(sequences)), list(map(len, sequences)))
    return (
        np.fromiter(chain.from_iterable(sequences), np.int64, len(sequence_idx)),
        sequence_idx,
    )


def _accumulate(sums: np.ndarray) -> None:
    """Compute an in-place prefix sum over rows. Adding whole rows pairwise is several times faster than ``cumsum``."""
    if len(sums) > 1:
        sums[1::2] += sums[:-1:2]
        _accumulate(sums[1::2])
        sums[2::2] += sums[1:-1:2]
