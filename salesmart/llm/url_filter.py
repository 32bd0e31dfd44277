"""URL filter on a sorted array of 64-bit digests.

Rules name a host and the beginning of a path. Their digests lie sorted in
one file, which Spark hands to every executor once; tasks map it into
memory, so that all workers of a machine share its pages. A URL is looked up
by binary search for all its host endings and path beginnings that have the
length of a rule, a batch at a time. The full strings lie in the same file
and settle collisions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import run_dir

#: Rules that a filter may have; they are sorted on the driver.
MOST_RULES = 5_000_000

PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = {k: k + 32 for k in range(65, 91)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, ASCII letters lowered, and the path; of a null, or without
    ``://``, both are empty."""
    found = PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def packed(rules: list[tuple[str, str, bool]]) -> bytes:
    """The file of ``rules`` (host, path, allowed): the counts, the sorted
    digests, where each string begins, the verdicts, the longest host in labels,
    the path lengths, and the strings. Of two equal rules the blocking one
    counts."""
    verdicts: dict[str, bool] = {}
    for host, path, allowed in rules:
        verdicts[host + path] = allowed and verdicts.get(host + path, True)
    texts = sorted((xxhash.xxh64_intdigest(t.encode()), t.encode()) for t in verdicts)
    starts = np.cumsum([0] + [len(t) for _, t in texts], dtype=np.int64)
    lengths = np.array(sorted({len(path) for _, path, _ in rules}), np.int64)
    labels = max((host.count(".") + 1 for host, _, _ in rules), default=0)
    return b"".join((
        np.array([len(texts), len(lengths), labels], np.int64).tobytes(),
        np.array([h for h, _ in texts], np.uint64).tobytes(), starts.tobytes(), lengths.tobytes(),
        bytes(verdicts[t.decode()] for _, t in texts), b"".join(t for _, t in texts)))


@dataclass
class Index:
    """A packed file as arrays that are read on demand."""

    digests: np.ndarray
    starts: np.ndarray
    lengths: list[int]
    labels: int
    verdicts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> Index:
        n, sizes, labels = data[:24].view(np.int64)
        ends = np.cumsum([24, 8 * n, 8 * (n + 1), 8 * sizes, n])
        part = [data[a:b] for a, b in zip(ends[:-1], ends[1:])]
        return cls(part[0].view(np.uint64), part[1].view(np.int64),
                   part[2].view(np.int64).tolist(), int(labels), part[3], data[ends[-1]:])

    def longest(self, urls: list[tuple[str, str]]) -> list[tuple[str, bool] | None]:
        """For each (host, path), the longest rule that fits and its verdict.
        Of two that are equally long, the one with the longer host counts."""
        keys: list[bytes] = []
        owners: list[int] = []
        for k, (host, path) in enumerate(urls):
            names = host.rsplit(".", self.labels)
            for m in range(min(self.labels, len(names)), 0, -1):
                ending = ".".join(names[-m:])
                for size in self.lengths:
                    if size <= len(path):
                        keys.append((ending + path[:size]).encode())
                        owners.append(k)
        out: list[tuple[str, bool] | None] = [None] * len(urls)
        if not keys or not len(self.digests):
            return out
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        first = np.searchsorted(self.digests, digests)
        for k in np.flatnonzero(self.digests[np.minimum(first, len(self.digests) - 1)] == digests):
            at = int(first[k])
            while at < len(self.digests) and self.digests[at] == digests[k]:
                text = self.texts[self.starts[at]:self.starts[at + 1]].tobytes()
                if text == keys[k]:
                    old = out[owners[k]]
                    if old is None or len(text.decode()) > len(old[0]):
                        out[owners[k]] = (text.decode(), bool(self.verdicts[at]))
                    break
                at += 1
        return out


def published(spark: SparkSession, rules: DataFrame) -> str:
    """Write the index of ``rules`` (host, path, allowed) to the shared folder,
    have Spark hand it to the executors, and return its name there. Rules with a
    null are passed over."""
    rows = (rules.select("host", "path", "allowed").dropna().distinct()
            .limit(MOST_RULES + 1).collect())
    if len(rows) > MOST_RULES:
        raise ValueError(f"a URL filter takes up to {MOST_RULES} rules")
    context = spark.sparkContext
    folder = run_dir(spark, "url_filter")
    name = f"rules-{folder.rsplit('-', 1)[-1]}.bin"
    path = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    stream = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(packed([tuple(r) for r in rows])))
    stream.close()
    context.addFile(path.toString())
    return name


def judged(pages: DataFrame, rules: DataFrame, otherwise: bool = True) -> DataFrame:
    """One row for each row of ``pages`` (page_id, url; others are not read):
    page_id, host, path, rule and verdict, ``allow`` or ``block``.

    A rule (host, path, allowed) fits its host and all subdomains if the path
    begins with the rule's; the longest one decides. Where none fits, rule is null
    and ``otherwise`` decides. A null url, or one without ``://``, has an empty
    host and path.
    """
    name = published(pages.sparkSession, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index.of(np.memmap(SparkFiles.get(name), np.uint8, "r"))
        for batch in batches:
            parts = [host_and_path(url) for url in batch.column(1).to_pylist()]
            found = index.longest(parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([h for h, _ in parts], pa.string()),
                 pa.array([p for _, p in parts], pa.string()),
                 pa.array([f and f[0] for f in found], pa.string()),
                 pa.array(["allow" if (f[1] if f else otherwise) else "block" for f in found],
                          pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url").mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")
