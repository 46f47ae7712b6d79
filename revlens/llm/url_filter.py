"""Allow and block lists for URLs, as a trie over reversed host labels and path segments.

A list entry is written ``host/path``.  It fits its host and all subdomains if the URL's path starts with the
entry's.  Of all entries that fit, the longest decides; of an allow and a block entry for the same place, block.

The trie is sent to every executor.  A list too long for that is joined with the places that a URL lies in instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.line_runs import ascii_lower
from revlens.sources.tables import read_table

MOST_ENTRIES = 1_000_000
"""The longest list that is sent to every executor as a trie."""

EXAMPLE_ENTRIES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z as a-z; empty for null or without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class UrlTrie:
    """Entries under their reversed host labels, then under whole path segments; the rest of a path is compared as text."""

    def __init__(self, entries: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for verdict, entry in entries:
            host, slash, path = entry.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            *segments, rest = (slash + path).split("/")
            node = node.setdefault("/", {})
            for segment in segments:
                node = node.setdefault(("segment", segment), {})
            node.setdefault("entries", []).append((len(entry), verdict == "block", rest, entry, verdict))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(entry, verdict) of the longest entry that fits."""
        best = None
        node = self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            under = node.get("/")
            for k in range(len(segments)):
                if under is None:
                    break
                for found in under.get("entries", ()):
                    if "/".join(segments[k:]).startswith(found[2]) and (best is None or found > best):
                        best = found
                under = under.get(("segment", segments[k]))
        return best and (best[3], best[4])


def _judged_by_join(pages: DataFrame, entries: DataFrame, otherwise: str) -> DataFrame:
    """``pages(host, path, ...)`` with ``rule`` and ``verdict`` from a list of any length.

    Each different place is joined under its host and parent hosts and under the folders of its path.
    """
    host, path = F.lower(F.substring_index("entry", "/", 1)), F.regexp_extract("entry", "(?s)^[^/]*(.*)$", 1)
    rules = entries.select("verdict", "entry", host.alias("suffix"), path.alias("start"), F.regexp_extract(path, "(?s)^(.*/)?", 0).alias("folder"), F.regexp_extract(path, "[^/]*$", 0).alias("rest"))
    labels, folders = rules.agg(F.max(F.size(F.split("suffix", "[.]"))), F.max(F.size(F.split("folder", "/")))).first()
    places = pages.select("host", "path").distinct().withColumns({"labels": F.reverse(F.split("host", "[.]")), "parts": F.split("path", "/")})
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(labels))), lambda k: F.concat_ws(".", F.reverse(F.slice("labels", F.lit(1), k))))
    starts = F.transform(F.sequence(F.lit(1), F.least(F.size("parts"), F.lit(folders))), lambda k: F.concat_ws("/", F.concat(F.slice("parts", F.lit(1), k - 1), F.array(F.lit("")))))
    places = places.select("host", "path", F.explode(suffixes).alias("suffix"), starts.alias("starts")).select("host", "path", "suffix", F.explode("starts").alias("folder"))
    fits = places.join(rules, ["suffix", "folder"]).where(F.startswith("path", "start"))
    best = F.max(F.struct(F.length("entry"), F.col("verdict") == "block", "rest", "entry", "verdict")).alias("best")
    found = fits.groupBy(F.col("host").alias("found host"), F.col("path").alias("found path")).agg(best)
    joined = pages.join(found, (F.col("host") == F.col("found host")) & (F.col("path") == F.col("found path")), "left")
    return joined.withColumns({"rule": F.col("best.entry"), "verdict": F.coalesce("best.verdict", F.lit(otherwise))}).drop("found host", "found path", "best")


def filter_urls(pages: DataFrame, entries: Iterable[tuple[str, str]] | DataFrame, otherwise: str = "allow", most: int = MOST_ENTRIES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for its column ``url``.

    ``entries`` are pairs of a verdict and an entry, or a table with these columns, which may have any length; more than ``most``
    are joined.  ``rule`` is the deciding entry, or null where none fits; such URLs, null and malformed ones
    included, get the verdict ``otherwise``.  Every row is judged and keeps its other columns.
    """
    url = F.col("url").cast("string")
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(url), "path": url_path(url)})
    if isinstance(entries, DataFrame):
        table = entries.select("verdict", "entry").where("entry is not null")
        entries = [tuple(r) for r in table.limit(most + 1).collect()]
        if len(entries) > most:
            return _judged_by_join(pages, table, otherwise)
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(entries))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trie.value.match(h, p) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            rules = pa.array([f and f[0] for f in found], pa.string())
            verdicts = pa.array([f[1] if f else otherwise for f in found], pa.string())
            yield pa.record_batch([*batch.columns, rules, verdicts], [*batch.schema.names, "rule", "verdict"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(judge, f"{fields}, rule string, verdict string")


def url_verdicts_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict under a small example list."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, EXAMPLE_ENTRIES).select("page_id", "host", "path", "rule", "verdict")
