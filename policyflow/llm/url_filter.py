"""Judge URLs by prefix rules and by a list of blocked domains held in a Bloom filter cascade.

The list is turned into a few small bit arrays.  The first encodes the listed
domains; it also lets some others through.  As all domains of the corpus are
known, these false positives are known too, and the next array encodes them.
Its own false positives among the listed ones go into a third, and so on until
none are left.  For every domain of the corpus the cascade then answers exactly
as the list would, without a join.

Keys are split into ranges of bounded size, each with a cascade of its own that one
task builds.  The cascades go to the pages in parts of bounded size; lists of up to
some 200 million domains fit into one part, longer ones take a pass over the pages
for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.llm.bloom import BloomFilter
from policyflow.llm.words import free_memory
from policyflow.session import materialize
from policyflow.shipping import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RANGE_KEYS = 2_000_000
PART_BYTES = 256 << 20


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next slash, question mark or hash, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and all domains above it, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def cascade_levels(hashes: np.ndarray, listed: np.ndarray) -> list[BloomFilter]:
    """Bloom filters that encode listed keys and false positives by turns, until no false positive is left."""
    levels: list[BloomFilter] = []
    encoded, other = hashes[listed], hashes[~listed]
    while len(encoded):
        levels.append(BloomFilter.build(encoded, salt=len(levels)))
        encoded, other = other[levels[-1].passes(other)], encoded
    return levels


def is_listed(levels: list[BloomFilter], hashes: np.ndarray) -> np.ndarray:
    """A key is listed if the first filter that stops it has an odd place, counted from zero, or none does and their number is odd."""
    stopped = np.full(len(hashes), len(levels))
    open_ = np.arange(len(hashes))
    for level, bloom in enumerate(levels):
        passed = bloom.passes(hashes[open_])
        stopped[open_[~passed]] = level
        open_ = open_[passed]
    return stopped % 2 == 1


@dataclass
class BloomCascades:
    """The cascades of some of the ``ranges`` that keys are split into. Keys of other ranges count as not listed."""

    ranges: int
    levels: dict[int, list[BloomFilter]]

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at, result = hashes % self.ranges, np.zeros(len(hashes), bool)
        for i in np.unique(at).tolist():
            if i in self.levels:
                mine = np.flatnonzero(at == i)
                result[mine] = is_listed(self.levels[i], hashes[mine])
        return result


def build_cascades(keys: DataFrame) -> Iterator[BloomCascades]:
    """Build the cascades of a table of distinct keys, (hash long, listed boolean), and hand them out in parts of about PART_BYTES."""
    ranges = max(1, -(-keys.count() // RANGE_KEYS))

    def build(table: pa.Table) -> pa.Table:
        free_memory()
        levels = cascade_levels(table["hash"].to_numpy(), table["listed"].to_numpy())
        return pa.table({
            "range": pa.array([table["range"][0].as_py()] * len(levels), pa.int64()), "level": pa.array(range(len(levels)), pa.int32()),
            "bits": pa.array([bloom.bits for bloom in levels], pa.int64()), "data": pa.array([bloom.data.tobytes() for bloom in levels], pa.binary())})

    keys = keys.select("hash", "listed", F.pmod("hash", F.lit(ranges).cast("long")).alias("range"))
    built = materialize(keys.groupBy("range").applyInArrow(build, "range long, level int, bits long, data binary"), "bloom-cascades")
    sizes = built.groupBy("range").agg(F.sum(F.octet_length("data")).alias("size")).orderBy("range").collect()
    part = np.cumsum([row["size"] for row in sizes]) // PART_BYTES
    for i in np.unique(part).tolist():
        mine = [row["range"] for row, at in zip(sizes, part) if at == i]
        levels: dict[int, list[BloomFilter]] = {}
        for row in built.where(F.col("range").between(mine[0], mine[-1])).orderBy("range", "level").toArrow().to_pylist():
            levels.setdefault(row["range"], []).append(BloomFilter(row["bits"], row["level"], np.frombuffer(row["data"], np.uint8)))
        yield BloomCascades(ranges, levels)


def _mark_listed(pages: DataFrame, domains: Column, cascades: BloomCascades) -> DataFrame:
    """Set ``listed`` where one of the hashes in ``domains`` is listed."""
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("boolean")
    def any_listed(hashes: pd.Series) -> pd.Series:
        sizes = hashes.str.len().to_numpy(np.int64)
        flat = np.concatenate([np.empty(0, np.int64), *hashes])
        hits = np.concatenate([[0], np.cumsum(shared.value.holds(flat))])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        return pd.Series(hits[edges[1:]] > hits[edges[:-1]])

    return pages.withColumn("listed", F.col("listed") | any_listed(domains))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], blocked: DataFrame) -> DataFrame:
    """Return (page_id, host, path, rule, verdict), one row per page.

    ``rules`` are pairs of a verdict and a domain with the start of a path, such
    as ``("allow", "net/")``.  A rule fits its domain and all below it; of the
    rules that fit a URL the longest wins.  Without a fitting rule a URL is
    blocked if its host or a domain above it is in ``blocked`` (column
    ``domain``), else allowed.  A null URL, or one without ``://``, has an empty
    host and path and is allowed.  Null and repeated entries of ``blocked``
    change nothing; empty tables are fine on either side.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    names = pages.select("host").distinct().select(F.explode(domains_of(F.col("host"))).alias("domain")).distinct()
    listed = blocked.select(F.translate("domain", UPPER, LOWER).alias("domain")).where("domain <> ''").distinct()
    marked = names.join(listed.withColumn("listed", F.lit(True)), "domain", "left")
    seed = 0
    while True:
        keys = materialize(
            marked.groupBy(F.xxhash64("domain", F.lit(seed)).alias("hash"))
            .agg(F.coalesce(F.bool_or("listed"), F.lit(False)).alias("listed"), F.count("*").alias("n")), "url-domains")
        if keys.where("listed and n > 1").isEmpty():  # else a domain shares the hash of a listed one
            break
        seed += 1
    domains = F.transform(domains_of(F.col("host")), lambda d: F.xxhash64(d, F.lit(seed)))
    pages = pages.withColumn("listed", F.lit(False))
    for number, cascades in enumerate(build_cascades(keys.select("hash", "listed"))):
        # Written between two parts, so that a task holds one part at a time.
        pages = _mark_listed(materialize(pages, "judged-pages") if number else pages, domains, cascades)
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("listed"), "block").otherwise("allow")
    for answer, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = text.partition("/")
        dotted = F.concat(F.lit("."), F.col("host"))
        fits = dotted.endswith("." + domain) & F.col("path").startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, answer).otherwise(verdict)
    return pages.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
