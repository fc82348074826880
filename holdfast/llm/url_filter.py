"""URL allowlists and blocklists, implemented with DataFrame operations only.

A rule is a canonical URL prefix: a host and a path prefix. Each page is looked up by all of its own
prefixes. Almost none of these match a rule, and a blocked Bloom filter rejects them map-side by checking a single
small block. Hosts are checked first, so path prefixes are generated only for hosts that may have a rule.
The remaining candidates go through an exact hash join with the rules, which removes the false positives.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    translate,
    xxhash64,
)

from holdfast.errors import InputError, require_columns, require_empty
from holdfast.operators.skew import is_broadcastable, join_skewed
from holdfast.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
BITS_PER_RULE = 16
# At 512 bits per block, this caps a filter at 16 MB. Rules beyond its capacity only raise the false positive rate.
MAX_BLOCKS = 1 << 18
_WORDS = [f"word_{index}" for index in range(8)]
_LOWER_CASE = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_URL = r"://([^/?#]*)([^?#]*)"
_KEY = ["rule_host", "rule_path"]


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return translate(coalesce(regexp_extract(url, _URL, 1), lit("")), *_LOWER_CASE)


def path_of(url: Column | str) -> Column:
    """Extract the path, from the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _URL, 2), lit(""))


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bits_per_rule: float = BITS_PER_RULE,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path is a
    prefix of the page's path. The longest rule wins; ties go to block rules, then to the longer host.
    Unmatched pages get a null ``rule`` and the ``default`` verdict.

    Every page is evaluated, even with a null or duplicate id. Rules without a host are ignored, a null path is
    treated as empty, and a verdict other than allow or block raises an error. URLs can be any length. Other columns
    are ignored, and empty input produces empty output.
    """
    normalized_rules = materialize(_normalize_rules(rules))
    require_empty(
        normalized_rules.where(f"verdict NOT IN ('{ALLOW}', '{BLOCK}')"),
        InputError,
        "rules with an unknown verdict",
    )
    n_rules, max_labels, path_lengths = normalized_rules.agg(
        count("*"),
        F.max(size(split("rule_host", r"\."))),
        collect_set(length("rule_path")),
    ).first()
    n_blocks = min(MAX_BLOCKS, 1 + int(n_rules * bits_per_rule) // (64 * len(_WORDS)))

    require_columns(pages, ["page_id", "url"], "the pages")
    parsed_pages = pages.select(
        struct(
            "page_id", extract_host("url").alias("host"), path_of("url").alias("path")
        ).alias("page")
    )
    hosts = _apply_bloom_filter(
        _explode_host_suffixes(parsed_pages, max_labels or 1),
        normalized_rules,
        n_blocks,
        ["rule_host"],
    )
    candidates = _apply_bloom_filter(
        _path_starts(hosts, sorted(path_lengths) or [0]), normalized_rules, n_blocks
    )
    rule = concat(*_KEY).alias("rule")
    priority = struct(length(rule), "verdict", length("rule_host"), rule)
    best_matches = (
        _join_exact_matches(candidates, normalized_rules)
        .groupBy("page")
        .agg(F.max(priority).alias("best"))
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return parsed_pages.join(best_matches.hint("shuffle_hash"), "page", "left").select(
        "page.*", "best.rule", verdict
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    rules_with_host = require_columns(
        rules, ["host", "path", "verdict"], "the rules"
    ).where(col("host") != "")
    return rules_with_host.select(
        translate("host", *_LOWER_CASE).alias("rule_host"),
        coalesce("path", lit("")).alias("rule_path"),
        coalesce("verdict", lit("")).alias("verdict"),
    ).distinct()


def _explode_host_suffixes(parsed_pages: DataFrame, max_labels: int) -> DataFrame:
    suffixes = f"transform(sequence(1, {max_labels}), labels -> substring_index(page.host, '.', -labels))"
    return parsed_pages.selectExpr(
        "page", f"explode(array_distinct({suffixes})) AS rule_host"
    )


def _path_starts(hosts: DataFrame, path_lengths: list[int]) -> DataFrame:
    """Explode each row into the distinct prefixes of its page's path at the given ``path_lengths``."""
    prefixes = f"transform(array({', '.join(map(str, path_lengths))}), n -> left(page.path, n))"
    return hosts.selectExpr("*", f"explode(array_distinct({prefixes})) AS rule_path")


def _apply_bloom_filter(
    prefixes: DataFrame, rules: DataFrame, n_blocks: int, key: Sequence[str] = _KEY
) -> DataFrame:
    """Keep the prefixes that pass the Bloom filter. Each key hashes to one block and sets one bit in each of its words."""
    hashes = {
        "block": pmod(xxhash64(*key), lit(n_blocks)),
        "bits": xxhash64(lit("bits"), *key),
    }
    bit_masks = {
        word: expr(f"shiftleft(1L, int(bits >> {6 * index} & 63))")
        for index, word in enumerate(_WORDS)
    }
    blocks = (
        rules.withColumns(hashes)
        .groupBy("block")
        .agg(*[bit_or(bit_masks[word]).alias(word) for word in _WORDS])
    )
    all_bits_set = reduce(
        and_, [col(word).bitwiseAND(bit_masks[word]) != 0 for word in _WORDS]
    )
    return (
        prefixes.withColumns(hashes)
        .join(broadcast(blocks), "block")
        .where(all_bits_set)
        .select("page", *key)
    )


def _join_exact_matches(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Join candidates to rules, using a broadcast join if the rules fit, or else a shuffle join with salted hot keys."""
    if is_broadcastable(rules):
        return candidates.join(broadcast(rules), _KEY)
    candidates = materialize(candidates)
    matched_rules = materialize(
        candidates.groupBy(*_KEY).count().hint("shuffle_hash").join(rules, _KEY)
    )
    return join_skewed(candidates, matched_rules, _KEY, "count", ["page"])
