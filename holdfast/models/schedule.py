"""Training settings shared by the models that train on the cluster."""

from dataclasses import dataclass, replace
from math import ceil, cos, pi

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from holdfast.operators.sampling import DEFAULT_SEED


@dataclass(frozen=True)
class Schedule:
    """A fixed-length training schedule with linear learning rate warmup followed by cosine decay.

    Training rows are hash-partitioned into ``steps_per_epoch`` mini-batches, with one update per batch.
    If batches would exceed roughly ``batch_size`` rows, the job uses more steps.
    """

    epochs: int
    learning_rate: float
    steps_per_epoch: int = 8
    warmup_share: float = 0.03
    seed: int = DEFAULT_SEED
    batch_size: int = 1_000_000

    def for_rows(self, n_rows: int) -> "Schedule":
        """Return a copy with enough steps per epoch for ``n_rows`` training rows."""
        return replace(
            self,
            steps_per_epoch=max(self.steps_per_epoch, ceil(n_rows / self.batch_size)),
        )

    def rate_at(self, progress: float) -> float:
        """Return the learning rate at ``progress``, the fraction of training completed."""
        if progress < self.warmup_share:
            return self.learning_rate * progress / self.warmup_share
        return (
            self.learning_rate
            * (1 + cos(pi * (progress - self.warmup_share) / (1 - self.warmup_share)))
            / 2
        )

    def rates(self) -> list[float]:
        """Return the learning rate for each step."""
        n_steps = self.epochs * self.steps_per_epoch
        return [self.rate_at((step + 0.5) / n_steps) for step in range(n_steps)]

    def mini_batch(self, *key_columns: str) -> Column:
        """Return each row's mini-batch index (its step within every epoch), based on ``key_columns``."""
        return mini_batch(self.seed, self.steps_per_epoch, *key_columns)


@dataclass(frozen=True)
class Convergence:
    """Settings for training until an epoch changes the mean validation loss by less than ``tolerance``.

    An epoch makes roughly one update per ``batch_size`` rows, so the update count scales with the corpus. An epoch
    that increases the loss is rolled back and, unless the increase is within tolerance, retried at half the learning
    rate. The training loss is used if there are no validation rows.
    """

    tolerance: float = 0.005
    batch_size: int = 1_000_000
    learning_rate: float = 2.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.tolerance, self.batch_size, self.learning_rate) <= 0:
            raise ValueError("tolerance, batch_size and learning_rate must be positive")


def mini_batch(seed: int, n_batches: int, *key_columns: str) -> Column:
    """Assign each row a mini-batch index by hashing ``seed`` and ``key_columns``."""
    return pmod(xxhash64(lit(seed), *key_columns), lit(n_batches)).cast("int")
