"""Fine-tuning lineage: the parent and ancestors of each run.

A run is named ``family`` or ``family-change``. The ``(family, parent_run)`` table maps each family to
the run that its members were fine-tuned from, or to null for the base model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    array_union,
    bool_or,
    collect_list,
    element_at,
    lit,
    map_from_entries,
    struct,
    substring_index,
    try_element_at,
)

from holdfast.errors import UnknownFamilyError, require_empty
from holdfast.sources.storage import materialize

# Lineage is resolved with a single lookup map up to this many families, and with iterative joins above it.
MAX_FAMILIES_IN_MAP = 256


def extract_family(name: Column | str) -> Column:
    """Return the part of a run or folder name before the first hyphen."""
    return substring_index(name, "-", 1)


def with_parent(df: DataFrame, families: DataFrame, name_col: str = "run") -> DataFrame:
    """Add the ``parent_run`` of the run or folder in ``name_col``; null if it has none."""
    parents = families.selectExpr("family AS _family", "parent_run")
    return (
        df.withColumn("_family", extract_family(name_col))
        .join(parents, "_family", "left")
        .drop("_family")
    )


def get_known_runs(predictions: DataFrame, train_runs: DataFrame) -> DataFrame:
    """Return every run that was scored or trained, with ``scored`` true if it has predictions."""
    runs = predictions.selectExpr("run", "true AS scored").union(
        train_runs.selectExpr("run", "false AS scored")
    )
    return (
        runs.where("run IS NOT NULL")
        .groupBy("run")
        .agg(bool_or("scored").alias("scored"))
    )


def build_run_lineage(
    runs: DataFrame, families: DataFrame, strict: bool = False
) -> DataFrame:
    """Resolve the family and parent of each run in :func:`get_known_runs`. ``strict`` raises on an unknown family."""
    known_families = families.selectExpr(
        "family", "parent_run", "if(parent_run IS NULL, 'root', 'derived') AS status"
    )
    lineage = runs.withColumn("family", extract_family("run")).join(
        known_families, "family", "left"
    )
    if strict:
        unknown_families = (
            lineage.where("status IS NULL")
            .groupBy("family")
            .agg(F.min("run").alias("run"))
        )
        require_empty(unknown_families, UnknownFamilyError, "unknown run family")
    return lineage.join(
        runs.selectExpr("run AS parent_run", "scored AS found"), "parent_run", "left"
    ).selectExpr(
        "run",
        "family",
        "parent_run",
        "coalesce(status, 'unknown_family') AS status",
        "coalesce(found, false) AS parent_scored",
    )


def build_lineage_chains(
    runs: DataFrame, families: DataFrame, max_in_map: int = MAX_FAMILIES_IN_MAP
) -> DataFrame:
    """Trace each run's lineage ``chain`` back to its ``origin`` and report why the traversal stopped.

    ``ending`` is ``root`` at the base model, ``unknown_family`` at a run whose family is not
    listed, and ``cycle`` at a run whose parent is already in the chain.
    """
    n_families = families.count()
    paths = (
        _build_paths_by_lookup(families, n_families)
        if n_families <= max_in_map
        else _build_paths_by_doubling(families)
    )
    # Each run has one parent, so everything after the first repeat is a duplicate and can be dropped.
    chains = runs.select("run", extract_family("run").alias("family")).join(
        paths, "family", "left"
    )
    chains = chains.selectExpr(
        "run", "array_distinct(concat(array(run), coalesce(path, array()))) AS chain"
    )
    chains = chains.withColumn("origin", element_at("chain", -1)).withColumn(
        "family", extract_family("origin")
    )
    stop_reasons = families.selectExpr(
        "family", "if(parent_run IS NULL, 'root', 'cycle') AS ending"
    )
    return chains.join(stop_reasons, "family", "left").selectExpr(
        "run",
        "chain",
        "size(chain) - 1 AS depth",
        "origin",
        "coalesce(ending, 'unknown_family') AS ending",
    )


def get_ancestors(runs: DataFrame, families: DataFrame) -> DataFrame:
    """Return one ``(run, depth, ancestor)`` row per ancestor of each run; the parent is at depth 1."""
    chains = build_lineage_chains(runs, families)
    return chains.selectExpr(
        "run", "posexplode_outer(chain) AS (depth, ancestor)"
    ).where("depth > 0")


def _build_paths_by_lookup(families: DataFrame, n_families: int) -> DataFrame:
    """Build each family's ancestor path with a lookup map. Path length is bounded by ``n_families``."""
    parent_map = families.agg(
        map_from_entries(collect_list(struct("family", "parent_run")))
    ).scalar()

    def append_parent(path: Column, _: Column) -> Column:
        last_run = try_element_at(path, lit(-1))
        return array_compact(
            array_union(
                path, array(try_element_at("parents", extract_family(last_run)))
            )
        )

    initial_path = array_compact(array("parent_run")).cast("array<string>")
    path = aggregate(array_repeat(lit(0), n_families), initial_path, append_parent)
    return families.withColumn("parents", parent_map).select(
        "family", path.alias("path")
    )


def _build_paths_by_doubling(families: DataFrame) -> DataFrame:
    """Build ancestor paths by pointer doubling: each self-join appends the path of the last ancestor's family."""
    paths = families.selectExpr(
        "family", "array_compact(array(parent_run)) AS path", "true AS grew"
    )
    while not paths.where("grew").isEmpty():
        path_ends = paths.withColumn(
            "last", extract_family(try_element_at("path", lit(-1)))
        )
        joined = path_ends.join(
            paths.selectExpr("family AS last", "path AS rest"), "last", "left"
        )
        merged = joined.selectExpr(
            "family",
            "size(path) AS was",
            "array_union(path, coalesce(rest, array())) AS path",
        )
        paths = materialize(
            merged.selectExpr("family", "path", "size(path) > was AS grew")
        )
    return paths.drop("grew")
