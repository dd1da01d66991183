"""Fingerprints of texts from anchors that depend only on the words that they cover.

An anchor is a run of :data:`RUN` words whose smallest inner pair of neighbours
(by hash) is the run's first or last pair: a closed syncmer over words. Whether
a run is chosen depends on the run alone, so a passage has the same anchors in
every text, wherever it stands, and of any six runs in a row one is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a run.
RUN = 8
#: A word, or the next 16 letters of a longer one, so that texts without spaces have words too.
WORD = r"[^\\x20\\x09-\\x0D]{1,16}"


def _with(name: str, value: str, result: str) -> str:
    """SQL for ``result``, in which ``name`` stands for ``value``, so that it is computed once."""
    return f"element_at(transform(array({value}), {name} -> {result}), 1)"


def _joined(array: str, steps: int, function: str) -> str:
    """SQL for an array that joins each element with the one ``steps`` later; its last elements have none to join."""
    return f"zip_with({array}, slice({array}, {steps + 1}, size({array})), (a, b) -> {function}(a, b))"


def anchors(text: str = "text") -> Column:
    """Array of (at, hash) for the anchors of the text column so named, in order.

    ``at`` is the number of words before the anchor, ``hash`` has 32 bits. A text with words but
    without an anchor (it has at most 12) has one for all its words. A null
    text, and one without words, has none.

    Hashes of eight words come from those of two and four, and the smallest of
    seven pairs from those of two and four, so no run is copied.
    """
    hashes = _with("fours", _joined("pairs", 2, "xxhash64"), _joined("fours", 4, "xxhash64"))
    smallest = _with("m2", _joined("pairs", 1, "least"), _with("m4", _joined("m2", 2, "least"), _joined("m4", 3, "least")))
    chosen = f"zip_with({smallest}, {_joined('pairs', 6, 'least')}, (inner, edge) -> inner = edge)"
    named = f"""transform(slice(zip_with({chosen}, {hashes}, (chosen, h) -> if(chosen, h, NULL)), 1, size(words) - {RUN - 1}),
        (h, i) -> if(h IS NULL, NULL, named_struct('at', i, 'hash', int(shiftright(h, 32)))))"""
    whole = "array(named_struct('at', 0, 'hash', int(shiftright(xxhash64(words), 32))))"
    return F.expr(_with("words", f"transform(regexp_extract_all(coalesce({text}, ''), '{WORD}', 0), w -> xxhash64(w))", f"""CASE
        WHEN size(words) = 0 THEN CAST(array() AS array<struct<at: int, hash: int>>)
        WHEN size(words) < {RUN} THEN {whole}
        ELSE {_with("pairs", f"slice({_joined('words', 1, 'xxhash64')}, 1, size(words) - 1)",
                    _with("found", f"array_compact({named})", f"if(size(found) = 0, {whole}, found)"))} END"""))


def likeness(first: str, second: str) -> Column:
    """Share of their distinct hashes that two columns of anchors' hashes have in common, from 0 to 1.

    It is 1 where both have none, and 0 where only one has none.
    """
    return F.expr(f"""if(size({first}) + size({second}) = 0, 1D, 2D * size(array_intersect({first}, {second}))
        / (size(array_distinct({first})) + size(array_distinct({second}))))""")


def written(hashes: str) -> Column:
    """A column of anchors' hashes as text, eight hexadecimal digits each."""
    return F.expr(f"lower(array_join(transform({hashes}, h -> lpad(hex(h & 4294967295L), 8, '0')), ''))")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, anchors) for each row of ``docs`` (doc_id, text; other columns are ignored).

    Equal texts have equal anchors. Repeated rows each give a row, and an empty
    table gives none.
    """
    return docs.select("doc_id", anchors("text").alias("anchors"))
