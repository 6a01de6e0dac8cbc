"""URL allowlist and blocklist filtering with a sort-merge range join.

Reversing the labels of ``www.example.com`` gives the sort key ``com.example.www.``, so a host and all
its subdomains form one contiguous key interval. Any two intervals are either nested or disjoint. URLs
and rules are sorted together by key and matched in a single pass using a stack of active rules.

Neither side is broadcast. Keys are split into balanced range partitions, even within a single hot host,
and each rule is replicated to every range that its interval overlaps. A task only holds the rules for
one host and its parent domains in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    repeat,
    reverse,
    sequence,
    split,
    substring,
)
from pyspark.sql.types import StringType, StructField, StructType

from textlens.llm.columns import ascii_lower, unpack_row, pack_row, sanitize_text
from textlens.llm.ranges import range_index, sample_range_bounds

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Maximum DNS host name length. Longer keys are matched in full, but partitioned by a prefix of this length.
_PARTITION_KEY_LENGTH = 255


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to a DataFrame with a ``url`` column.

    The host follows the first ``://`` and ends at ``/``, ``?`` or ``#``; ASCII letters are lower-cased.
    The path then runs up to ``?`` or ``#``. ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host and then in favour of ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. URLs are never
    truncated for matching. A rule with a null path matches every path; one without a host, or with a
    verdict other than ``allow`` or ``block``, is ignored. Each row of ``pages`` produces one output row,
    duplicate rules have no effect, and either input may be empty. Existing columns with an output name are
    overwritten. All other columns are shuffled and sorted with the URLs, so drop large ones first.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    urls = pages.select(
        pack_row(),
        ascii_lower(regexp_extract(sanitize_text("url"), _HOST_AND_PATH, 1)).alias(
            "host"
        ),
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH, 2).alias("path"),
    ).withColumn("key", _host_key(col("host")))
    valid_rules = (
        rules.select(
            ascii_lower(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
            "verdict",
        )
        .filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .withColumn("key", _host_key(col("host")))
    )

    # Salt the key with a row hash so that a hot host can be split across ranges.
    key_prefix = substring("key", 1, _PARTITION_KEY_LENGTH)
    salted_key = concat(key_prefix, lit(" "), F.hex(F.hash(col("row").cast("string"))))
    bounds = sample_range_bounds(
        urls.select(salted_key).union(valid_rules.select(key_prefix))
    )
    max_key = concat(key_prefix, repeat(lit(chr(0x10FFFF)), _PARTITION_KEY_LENGTH))
    overlapping_ranges = sequence(
        range_index(key_prefix, bounds), range_index(max_key, bounds)
    )
    merged = urls.withColumn("range", range_index(salted_key, bounds)).unionByName(
        valid_rules.withColumn("range", explode(overlapping_ranges)),
        allowMissingColumns=True,
    )

    output_cols = ("host", "path", "rule", "verdict")
    schema = StructType(
        [
            merged.schema["row"],
            *(StructField(name, StringType()) for name in output_cols),
        ]
    )
    matched = (
        merged.repartition("range")
        .sortWithinPartitions("key", col("verdict").asc_nulls_last())
        .mapInArrow(lambda batches: _match_sorted_urls(batches, default), schema)
    )
    return unpack_row(matched, **{name: col(name) for name in output_cols})


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


class _HostRules:
    """Path rules for one host, which apply to every key prefixed by the host's key."""

    def __init__(self, key: str, host: str):
        self.key, self.host = key, host
        self.verdicts: dict[str, str] = {}
        self.path_lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.path_lengths:
            if verdict := self.verdicts.get(path[:length]):
                yield self.host + path[:length], verdict


def _match_sorted_urls(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules. Rows must be sorted by key, then in the order ``allow`` rules, ``block`` rules, URLs."""
    stack: list[_HostRules] = []
    for batch in batches:
        matched_rules, verdicts = [], []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, verdict)
            else:
                matches = (
                    match for rules in reversed(stack) for match in rules.fitting(path)
                )
                rule, verdict = max(
                    matches, key=lambda match: len(match[0]), default=(None, default)
                )
                matched_rules.append(rule)
                verdicts.append(verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(["row", "host", "path"])
        with_rules = urls.append_column("rule", pa.array(matched_rules, pa.string()))
        yield with_rules.append_column("verdict", pa.array(verdicts, pa.string()))
