"""Tokenizer selection for :mod:`holdfast.operators.tokens`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from holdfast.models.vocabularies import Tokenizers


class RunTokenizer:
    """A run's tokenizer, selected either by a fixed run name or per row by a run column."""

    def __init__(self, tokenizers: Tokenizers, run: str | Column):
        self._tokenizers = tokenizers
        self._run = lit(run)
        self.pad_id = tokenizers.pad_id(self._run)

    def encode(self, texts: DataFrame, max_length: int | None) -> DataFrame:
        return self._tokenizers.encode(
            texts.withColumn("_run", self._run), "_run", max_length
        ).drop("_run")
