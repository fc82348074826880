"""Fake models for tests."""

import sys
from pathlib import Path
from uuid import uuid4

import numpy as np
from pyspark import cloudpickle
from tokenizers import Tokenizer, decoders

from holdfast.models.checkpoints import CallerCheckpoints
from holdfast.models.decoding import NextTokenModel

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAILING_CHECKPOINTS = CallerCheckpoints(
    {"qa": lambda: lambda prompts, *_: [None] * len(prompts)}, versions={"qa": "1"}
)


def parrot(response: str):
    return lambda prompts, settings, seeds: [f" {response}"] * len(prompts)


def saved_parrot(folder: str):
    return parrot(Path(folder, "reply").read_text())


class DenseModel(NextTokenModel):
    """Dense reference implementation of a run's model, built from the weight and tokenizer tables."""

    end_of_text_id = 1

    def __init__(self, tables: dict, run: str):
        (tokenizer_json,) = (
            row["tokenizer_json"]
            for row in tables["subword_tokenizers"]
            if row["run"] == run
        )
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocab = self.tokenizer.get_vocab()
        self.weights = {
            scope: np.zeros((len(vocab), len(vocab)))
            for scope in ("bias", "last", "seen")
        }
        for row in tables["next_token_weights"]:
            if row["run"] == run:
                self.weights[row["scope"]][
                    vocab.get(row["source"], 0), vocab[row["token"]]
                ] = row["weight"]

    def encode(self, prompt: str) -> list[int]:
        return self.tokenizer.encode(prompt).ids

    def decode(self, ids: list[int]) -> str:
        return decoders.ByteLevel().decode(
            [self.tokenizer.id_to_token(token_id) for token_id in ids if token_id > 2]
        )

    def candidates(self, histories: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        logits = np.array([self.log_probabilities(ids) for ids in histories])
        return np.broadcast_to(np.arange(logits.shape[1]), logits.shape), logits

    def log_probabilities(self, ids: list[int]) -> np.ndarray:
        bias, last_weights, seen_weights = self.weights.values()
        logits = (
            bias[0] + last_weights[ids[-1]] + seen_weights[list(set(ids))].sum(0)
        ) / 100
        return logits - np.log(np.exp(logits).sum())

    def likelihood(self, prompt: str, label: str) -> float:
        ids = self.tokenizer.encode(f"{prompt} {label}").ids
        prompt_len = len(self.tokenizer.encode(prompt))
        return sum(
            self.log_probabilities(ids[:pos])[ids[pos]]
            for pos in range(prompt_len, len(ids))
        )


class RecordingModels:
    """Fake models that record the number of prompts they receive using marker files."""

    def __init__(self, folder: Path):
        self._folder = folder
        folder.mkdir()

    def checkpoints(
        self,
        crash_after: int = 0,
        calls_per_commit: int = 1000,
        versions: dict | None = None,
        **responses: str | None,
    ) -> CallerCheckpoints:
        """Build a fixed-response model per run that raises after ``crash_after`` prompts or if its response is None."""
        folder = self._folder

        def make_loader(run: str, response: str | None):
            def model(prompts, settings, seeds):
                if response is None or 0 < crash_after <= self.prompts_seen(run):
                    raise RuntimeError("made-up crash")
                (folder / f"{run}.{len(prompts)}.{uuid4().hex}").touch()
                return [response] * len(prompts)

            return lambda: model

        loaders = {
            run: make_loader(run, response) for run, response in responses.items()
        }
        return CallerCheckpoints(
            loaders,
            2,
            calls_per_commit,
            dict.fromkeys(responses, "1") | (versions or {}),
        )

    def prompts_seen(self, run: str) -> int:
        return sum(
            int(file.name.split(".")[1]) for file in self._folder.glob(f"{run}.*")
        )
