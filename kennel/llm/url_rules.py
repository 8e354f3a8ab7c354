"""Judge page URLs by allow and block rules in one sorted sweep.

With a host's labels reversed (``org.example.www.``), a domain and all its
subdomains are neighbours in sorted order, so a rule's host is an interval of
keys. Pages and rules are cut into the same key ranges and each range is swept
once: rules open and close like nested brackets, and a stack holds those that
are open at the current page. The page then takes the longest of them whose
path it starts with.

Range borders come from a sample of the pages' keys. A page's own number ends
its key, so even a host with a large share of all pages is cut into several
ranges. A rule goes to every range that its interval touches. Spark sorts the
ranges, and a task reads them as a stream.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.sources.tables import table_path

# (verdict, host, path): production rules for language sections of two top-level domains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DEFAULT_VERDICT = "allow"
RANGE_PAGES = 50_000
SAMPLES_PER_RANGE = 30
# Ranges are swept as streams, so they may grow once there are so many.
MOST_RANGES = 4096
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Sorts after every key that starts with a given host.
AFTER = "\U0010ffff"
# What the sweep needs of pages and rules.
SWEPT = ("__range", "__key", "path", "__rule", "__verdict")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for NULL or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, CAPITALS, CAPITALS.lower()), path


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each ended by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Pages with their rule and verdict, from pages and rules sorted by range and key, rules first."""
    # Open rules: (host key, path, length, rule, verdict).
    stack: list[tuple] = []
    current = None
    for batch in batches:
        found = []
        for where, key, path, rule, verdict in zip(*(batch.column(c).to_pylist() for c in SWEPT)):
            if where != current:
                current, stack = where, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, path, len(rule), rule, verdict))
                continue
            fitting = [r for r in stack if path.startswith(r[1])]
            found.append(max(fitting, key=lambda r: (r[2], len(r[0])))[3:] if fitting else (None, default))
        pages = batch.filter(pc.is_null(batch.column("__rule"))).select(
            [c for c in batch.schema.names if not c.startswith("__")])
        for k, name in enumerate(("rule", "verdict")):
            pages = pages.append_column(name, pa.array([f[k] for f in found], pa.string()))
        yield pages


def judge(pages: DataFrame, rules: DataFrame | Iterable[tuple], url: str = "url",
          default: str = DEFAULT_VERDICT, range_pages: int = RANGE_PAGES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; such columns are replaced.

    ``rules`` has (verdict, host, path) rows without NULLs. A rule fits its host
    and all subdomains if the page's path starts with the rule's path. The
    longest rule (host and path together) wins, then the one with the longer
    host. Pages without a fitting rule, NULL URLs among them, get ``default``;
    repeated rows are kept, and an empty table gives no rows.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "verdict string, host string, path string")
    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"__host": host, "__path": path}).drop("host", "path", "rule", "verdict")
    pages = pages.withColumnsRenamed({"__host": "host", "__path": "path"}).withColumn("__key", F.concat(
        host_key(F.col("host")), F.lit("\x00"), F.hex(F.xxhash64(F.monotonically_increasing_id()))))
    rows = pages.count()
    ranges = min(-(-max(rows, 1) // range_pages), MOST_RANGES)
    # A bounded number of keys for each border; borders only balance the ranges.
    share = min(1.0, SAMPLES_PER_RANGE * ranges / max(rows, 1))
    sample = sorted(r[0] for r in pages.select("__key").sample(share, seed=5).collect()) if ranges > 1 else []
    borders = sample[::SAMPLES_PER_RANGE][1:]

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(borders, k) for k in keys.to_pylist()], pa.int32())

    ruled = rules.select("path", F.concat("host", "path").alias("__rule"),
                         F.col("verdict").alias("__verdict"), host_key(F.col("host")).alias("__key"))
    ruled = ruled.withColumn("__range", F.explode(F.sequence(
        range_of("__key"), range_of(F.concat("__key", F.lit(AFTER))))))
    both = (pages.withColumn("__range", range_of("__key")).unionByName(ruled, allowMissingColumns=True)
            .repartition(ranges, "__range").sortWithinPartitions("__range", "__key", F.col("__rule").isNull()))
    added = [T.StructField(c, T.StringType()) for c in ("rule", "verdict")]
    kept = [f for f in both.schema if not f.name.startswith("__")]
    return both.mapInArrow(lambda batches: sweep(batches, default), T.StructType(kept + added))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, and the rule that says so."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    return judge(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
