"""Document trees: ``<root>/<split>/<class>/<name>``, one document per file.

A tree is read into a *listing* with the columns of Spark's ``binaryFile`` source
(path, modification_time, length, content). A listing may come from a live directory
(:func:`scan_tree`) or from a table that already holds one. :func:`documents` turns a
listing into typed documents; :func:`quarantine` explains every entry it skips or flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitally.functions.text import STOP_WORDS, TOKEN_PATTERN, decode_utf8, is_valid_utf8, kept_tokens
from lexitally.sources.files import list_files, qualified, read_files

SPLITS = ("train", "test")

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

DOCUMENT_COLUMNS = ["split", "doc_id", "label", "file_name", "content", "text"]


def scan_tree(spark: SparkSession, root: str) -> DataFrame:
    """Lists every file below ``root`` with its bytes, as one unsplit record per file, empty files included."""
    return read_files(list_files(spark, root))


def infer_root(listing: DataFrame) -> str:
    """The tree root: the longest common directory of all paths, cut before a split directory.

    A directory with a split right below it is the root, whatever the names above it.

    The lexicographically smallest and largest paths share exactly the prefix common to all
    paths, so a single two-value aggregate finds it.
    """
    row = listing.agg(F.min("path").alias("lo"), F.max("path").alias("hi")).first()
    if row is None or row.lo is None:
        raise ValueError("the listing is empty; no tree root can be inferred")
    lo, hi = row.lo, row.hi
    n = 0
    for a, b in zip(lo, hi):
        if a != b:
            break
        n += 1
    prefix = lo[:n]
    if lo == hi:
        prefix = lo
    common = prefix[: prefix.rfind("/")] if "/" in prefix else ""
    if all(path[len(common) + 1 :].split("/")[0] in SPLITS for path in (lo, hi)):
        return common
    segments = common.split("/")
    for i in range(len(segments) - 1, 0, -1):
        if segments[i] in SPLITS:
            return "/".join(segments[:i])
    return common


def _parts(path: Column, root: str) -> tuple[Column, Column]:
    prefix = root.rstrip("/") + "/"
    inside = path.startswith(prefix)
    rel = F.substring(path, len(prefix) + 1, 1 << 30)
    return inside, F.split(rel, "/")


def documents(listing: DataFrame, root: str | None = None) -> DataFrame:
    """Typed documents of a listing: split, doc_id, label, file_name, content, text.

    A document is a file exactly one directory below ``<root>/train`` or ``<root>/test``
    whose name does not start with ``_`` or ``.``; every other entry is skipped. The label is
    the directory name, kept whole (spaces, ``@`` and non-ASCII letters included); the
    identity is ``<label>/<name>``, so one name under two classes is two documents. Bytes are
    kept unchanged and decoded once as UTF-8, invalid sequences replaced.
    """
    if root is None:
        root = infer_root(listing)
    inside, parts = _parts(F.col("path"), root)
    split, label, name = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    return _typed(listing, inside & (F.size(parts) == 3) & split.isin(*SPLITS), split, label, name)


def _typed(listing: DataFrame, placed: Column, split: Column, label: Column, name: Column) -> DataFrame:
    """The documents among the entries that are ``placed`` where documents lie."""
    usable = placed & (F.length(label) > 0) & (F.length(name) > 0) & ~name.startswith("_") & ~name.startswith(".")
    return (
        listing.where(usable)
        .select(
            split.alias("split"),
            F.concat_ws("/", label, name).alias("doc_id"),
            label.alias("label"),
            name.alias("file_name"),
            F.col("content"),
            decode_utf8(F.col("content")).alias("text"),
            F.col("modification_time"),
            F.col("length"),
        )
    )


def class_folders(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """The documents of a live directory ``<folder>/<class>/<name>``, all of one split.

    Columns and rules are those of :func:`documents`; a folder without files gives none.
    """
    inside, parts = _parts(F.col("path"), qualified(spark, folder))
    label, name = (F.try_element_at(parts, F.lit(i)) for i in (1, 2))
    return _typed(scan_tree(spark, folder), inside & (F.size(parts) == 2), F.lit(split), label, name)


def split_documents(docs: DataFrame, split: str) -> DataFrame:
    return docs.where(F.col("split") == split)


def quarantine(
    listing: DataFrame,
    root: str | None = None,
    pattern: str = TOKEN_PATTERN,
    stop_words=STOP_WORDS,
) -> DataFrame:
    """Every listing entry that is not a usable document or needs attention, with sorted reasons.

    Reasons: outside_split, wrong_depth, hidden, empty, invalid_utf8, label_unstorable (the
    class holds ``@`` or ``/``), no_tokens (non-empty, valid text without a kept token).
    """
    if root is None:
        root = infer_root(listing)
    inside, parts = _parts(F.col("path"), root)
    first = F.try_element_at(parts, F.lit(1))
    name = F.try_element_at(parts, F.lit(-1))
    label = F.try_element_at(parts, F.lit(2))
    in_split = inside & first.isin(*SPLITS) & (F.size(parts) >= 2)
    right_depth = in_split & (F.size(parts) == 3)
    valid = is_valid_utf8(F.col("content"))
    empty = F.col("length") == 0
    no_tokens = (
        ~empty & valid & (F.size(kept_tokens(decode_utf8(F.col("content")), pattern, stop_words)) == 0)
    )
    checks = [
        ("outside_split", ~in_split),
        ("wrong_depth", ~right_depth),
        ("hidden", name.startswith("_") | name.startswith(".")),
        ("empty", empty),
        ("invalid_utf8", ~valid),
        ("label_unstorable", right_depth & (label.contains("@") | label.contains("/"))),
        ("no_tokens", no_tokens),
    ]
    reasons = F.array_sort(
        F.filter(F.array(*[F.when(c, F.lit(code)) for code, c in checks]), lambda r: r.isNotNull())
    )
    return listing.select("path", reasons.alias("reasons")).where(F.size("reasons") > 0)
