"""Near-duplicate documents by SimHash: fingerprints within a few bits form a group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratus.llm.fingerprints import close_fingerprints, majority_bits
from stratus.operators.components import connected_components
from stratus.session import stored


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words between ASCII white space, runs of words hashed.

    A text of fewer words than a shingle is one shingle. A text without words,
    or none at all, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    return majority_bits(np.fromiter((xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column of :func:`text_fingerprint` as a signed 64-bit integer."""
    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(batch, "long")(text.cast("binary"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text; other columns are ignored).

    Fingerprints within ``max_bits`` bits link their documents; component_id is
    the smallest doc_id reachable. Copies share a fingerprint and are compared
    as one. Null and empty texts have fingerprint 0, linked like any other. A
    row without a doc_id takes part, but never names a group unless all of its
    group lack one (component_id is then null). An empty table gives no rows.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                    "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    components = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    linked = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    heads = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(heads, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    All columns stay. Rows that share a doc_id are one document and stay or go
    together; rows without a doc_id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    repeats = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)
