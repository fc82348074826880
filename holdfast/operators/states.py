"""Parsing of saved trainer states: JSON documents with a run's settings and full log history."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    isnotnull,
    lit,
    map_filter,
    transform,
    transform_values,
)

from holdfast.functions import json_text
from holdfast.sources.storage import materialize
from holdfast.sources.tables import LOG_FIELDS

# Maps each run setting to its JSON key in a saved state.
SETTING_KEYS = {
    "epochs": "num_train_epochs",
    "global_steps": "global_step",
    "train_batch_size": "train_batch_size",
    "logging_steps": "logging_steps",
    "save_steps": "save_steps",
}
LONG_HISTORY_THRESHOLD = 10_000

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "fault",
}


@dataclass(frozen=True)
class SavedStates:
    """Parsed trainer states. ``states`` has one :func:`parse_states` row per state, excluding the history.

    ``parts`` stores the history in chunks: each row's ``history`` has ``n_entries`` entries starting at ``first_entry``.
    """

    PART_COLUMNS = ["run", "state_id", "first_entry", "n_entries", "history"]

    states: DataFrame
    parts: DataFrame

    @classmethod
    def from_texts(cls, raw_states: DataFrame) -> "SavedStates":
        """Parse rows of ``(state_id, run, state_json)`` with an optional ``file_path`` column."""
        metadata_cols = [
            name
            for name in ("state_id", "run", "file_path")
            if name in raw_states.columns
        ]
        parsed = materialize(
            parse_states(raw_states.select(*metadata_cols, "state_json"))
        )
        parts = (
            parsed.where("readable")
            .selectExpr("*", "0L AS first_entry")
            .select(cls.PART_COLUMNS)
        )
        return cls(parsed.drop("history"), parts)

    def union(self, other: "SavedStates") -> "SavedStates":
        return SavedStates(
            self.states.unionByName(other.states), self.parts.union(other.parts)
        )

    def unreadable(self) -> DataFrame:
        """Return the original input rows for states that failed to parse."""
        malformed = self.states.where("NOT readable").drop(
            *SETTING_KEYS, "readable", "n_entries"
        )
        return malformed.withColumnRenamed("unreadable_json", "state_json")

    def newest(self) -> DataFrame:
        """Return the latest readable state for each run."""
        return self._of_newest(
            self.states.where("readable").drop("readable", "unreadable_json")
        )

    def entries(self) -> DataFrame:
        """Explode each run's latest readable history into ``(run, entry_no, entry)``. Only long parts are shuffled."""

        def explode_history(parts: DataFrame) -> DataFrame:
            exploded = parts.selectExpr(
                "run", "first_entry", "posexplode(history) AS (place, entry)"
            )
            return exploded.selectExpr(
                "run", "first_entry + place AS entry_no", "entry"
            )

        parts = self._of_newest(self.parts)
        is_long = col("n_entries") > LONG_HISTORY_THRESHOLD
        return explode_history(parts.where(~is_long)).union(
            explode_history(parts.where(is_long)).repartition("run", "entry_no")
        )

    def _of_newest(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to each run's latest readable state, aggregating only the ids to find it."""
        latest_ids = (
            self.states.where("readable")
            .groupBy("run")
            .agg(F.max("state_id").alias("state_id"))
        )
        return df.join(latest_ids, ["run", "state_id"], "left_semi")


def parse_states(states: DataFrame) -> DataFrame:
    """Replace ``state_json`` with its settings and a ``history`` of JSON entries, preserving value types.

    A state is ``readable`` only if it is a single complete JSON object with a ``log_history`` array. Otherwise its
    history is null and its raw text is kept in ``unreadable_json``.
    """
    settings_ddl = ", ".join(f"{key} string" for key in SETTING_KEYS.values())
    # The parser stops after the first value, so wrap the state in an array, followed by a sentinel that cannot
    # occur in the input. Any trailing content then either causes a syntax error or displaces the sentinel.
    sentinel = f"end_{uuid4().hex}"
    string_sentinel = f"string_{uuid4().hex}"
    schema = f"{sentinel} array<struct<{settings_ddl}, log_history array<string>, {sentinel} boolean>>, fault string"
    escaped = json_text.escape_array_strings(
        json_text.escape_non_finite(col("state_json"), sentinel), string_sentinel
    )
    wrapped = concat(
        lit(f'{{"{sentinel}":['), escaped, lit(f',{{"{sentinel}":true}}]}}')
    )
    parsed = states.withColumn(
        "doc", from_json(wrapped, schema, _STRICT_JSON)
    ).selectExpr(
        "*",
        f"get(doc.{sentinel}, 0) AS state",
        f"if(get(doc.{sentinel}, 1).{sentinel} AND doc.fault IS NULL, get(doc.{sentinel}, 0).log_history, NULL) AS history",
    )
    with_non_finite = transform(
        "history", lambda entry: json_text.unescape_non_finite(entry, sentinel)
    )
    return parsed.select(
        *[name for name in states.columns if name != "state_json"],
        *[
            F.expr(_parse_integer_sql(f"state.{key}")).alias(name)
            for name, key in SETTING_KEYS.items()
        ],
        isnotnull("history").alias("readable"),
        transform(
            with_non_finite,
            lambda entry: json_text.unescape_array_strings(entry, string_sentinel),
        ).alias("history"),
        array_size("history").cast("bigint").alias("n_entries"),
        F.expr("if(history IS NULL, state_json, NULL) AS unreadable_json"),
    )


def tidy_log(entries: DataFrame) -> DataFrame:
    """Parse each entry's known fields into typed columns. Non-numbers, including numeric strings, become null."""
    metrics = [field for field in LOG_FIELDS if field != "step"]
    schema = "step string, " + ", ".join(f"{metric} double" for metric in metrics)
    return entries.withColumn(
        "values", from_json(json_text.prefix_string_values("entry"), schema)
    ).selectExpr(
        "run",
        "entry_no",
        f"{_parse_integer_sql('values.step')} AS step",
        *[f"values.{metric}" for metric in metrics],
    )


def extract_entry_cells(entries: DataFrame) -> DataFrame:
    """Extract each entry's ``cells``: a map from every non-null field, known or not, to its value as text."""
    return _with_cells(entries, json_text.parse_typed_fields("entry"))


def extract_numeric_cells(entries: DataFrame) -> DataFrame:
    """Like :func:`extract_entry_cells`, but keep only numeric values, including unquoted NaN and infinity."""
    return _with_cells(
        entries,
        map_filter(
            json_text.parse_typed_fields("entry"),
            lambda _, value: value.kind == "number",
        ),
    )


def profile_value_types(entries: DataFrame) -> DataFrame:
    """Compute ``n_values``, ``n_non_finite`` and ``first_entry`` per ``run``, ``field`` and JSON type (``kind``)."""
    values = entries.select(
        "run",
        "entry_no",
        explode(json_text.parse_typed_fields("entry")).alias("field", "value"),
    )
    is_non_finite = F.expr(
        "value.kind = 'number' AND NOT abs(try_cast(value.text AS double)) < double('inf')"
    )
    return values.groupBy("run", "field", "value.kind").agg(
        count("*").alias("n_values"),
        count_if(is_non_finite).alias("n_non_finite"),
        F.min("entry_no").alias("first_entry"),
    )


def _with_cells(entries: DataFrame, fields: Column) -> DataFrame:
    return entries.select(
        "run",
        "entry_no",
        transform_values(fields, lambda _, value: value.text).alias("cells"),
    )


def _parse_integer_sql(expr: str) -> str:
    """Return SQL to parse an integer that a trainer may have saved as ``3`` or ``3.0``."""
    return f"try_cast(try_cast({expr} AS decimal(38, 9)) AS bigint)"
