"""Find secrets in texts: a trigram index names the documents to search, patterns find the spans.

Most documents hold no secret, and most patterns need certain three-letter
pieces to match at all. The needed pieces are derived from each pattern as a
Boolean query (any of several sets of trigrams), the documents that have all
trigrams of a set are found in an inverted index, and only they are searched.
A pattern that needs no trigram is searched for in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

try:
    from re import _parser as pattern_parser
except ImportError:  # before Python 3.11
    import sre_parse as pattern_parser


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern valid in Java and Python, and how long its group (0: the match) must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds that are always reported, in order.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)

#: Further kinds: private-key headers, signed web tokens, credentials in an address, and bearer headers.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("address", r"://[A-Za-z0-9._-]{1,64}:[^\x20\x09-\x0D/@]{3,128}@"),
    Rule("bearer", r"(?i)bearer\x20+([A-Za-z0-9._~+/-]{20,})", group=1, least=20),
)

RULES = BASE_RULES + MORE_RULES


def _literals(items) -> list[list[str]]:
    """Ways to match a parsed pattern, each as the runs of letters that it must contain."""
    ways: list[list[str]] = [[""]]
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            ways = [[*way[:-1], way[-1] + chr(value)] for way in ways]
            continue
        if name == "SUBPATTERN":
            inner = _literals(value[-1])
        elif name == "BRANCH":
            inner = [way for branch in value[1] for way in _literals(branch)]
        elif name == "MAX_REPEAT" and value[0] >= 1:
            inner = [["", *way, ""] for way in _literals(value[2])]
        else:  # a class, an optional part or a longer repetition: nothing certain, and it ends the run
            inner = [["", ""]]
        ways = [[*way[:-1], way[-1] + more[0], *more[1:]] for way in ways for more in inner]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which every match contains at least one set whole; [] if none is certain."""
    ways = [frozenset(run.lower()[i:i + 3] for run in way for i in range(len(run) - 2))
            for way in _literals(pattern_parser.parse(pattern))]
    return sorted(set(ways), key=sorted) if all(ways) else []


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for ``trigrams``: one row (trigram, doc_id) for each document that contains it."""
    found = F.filter(F.array(*(F.when(F.col("lower").contains(t), F.lit(t)) for t in trigrams)),
                     lambda t: t.isNotNull())
    return docs.select("doc_id", F.lower("text").alias("lower")).select(
        "doc_id", F.explode(found).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): the documents that can match an indexed rule, with the kinds of those rules.

    The postings of a set of trigrams are intersected by counting how many of
    them name a document. Rows that share a doc_id are candidates together.
    """
    sets = [(rule.kind, n, t) for rule in rules for n, way in enumerate(trigram_query(rule.pattern)) for t in way]
    clauses: dict[tuple[str, int], list[str]] = {}
    for kind, n, trigram in sets:
        clauses.setdefault((kind, n), []).append(trigram)
    postings = trigram_postings(docs, sorted({t for _, _, t in sets}))
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    by_kind: dict[str, list[Column]] = {}
    for (kind, _), way in clauses.items():
        whole = F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(way))))) == len(way)
        by_kind.setdefault(kind, []).append(whole)
    kinds = F.filter(F.array(*(F.when(reduce(Column.__or__, ways), F.lit(kind)) for kind, ways in by_kind.items())),
                     lambda k: k.isNotNull())
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule) -> str:
    """SQL for the spans of a rule in ``text``: array of (start, end), code points, end exclusive.

    The text between matches and the matches give all positions as running sums.
    """
    pattern = "'" + rule.pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"""aggregate(
        arrays_zip(slice(split(text, {pattern}, -1), 1, size(regexp_extract_all(text, {pattern}, 0))),
                   regexp_extract_all(text, {pattern}, 0),
                   regexp_extract_all(text, {pattern}, {rule.group})),
        named_struct('at', 0L, 'spans', CAST(array() AS array<struct<start: bigint, end: bigint>>)),
        (done, x) -> named_struct(
            'at', done.at + length(x.`0`) + length(x.`1`),
            'spans', if(length(x.`2`) >= {rule.least},
                concat(done.spans, array(named_struct('start', done.at + length(x.`0`),
                                                      'end', done.at + length(x.`0`) + length(x.`1`)))),
                done.spans)),
        done -> done.spans)"""


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for each row of ``docs``; spans is an array of (start, place, end, kind), sorted.

    ``place`` is the rule's position in ``rules``; spans are in order of start,
    then place. Per rule they are leftmost and do not overlap, and those whose
    group is too short are dropped. Null and empty texts have no spans. Rows
    without a doc_id are searched like the others.
    """
    indexed = [rule.kind for rule in rules if trigram_query(rule.pattern)]
    named = candidates(docs, rules).select(F.col("doc_id").alias("candidate"), "kinds") if indexed else None
    texts = docs.select("doc_id", "text")
    texts = texts.withColumn("kinds", F.array().cast("array<string>")) if named is None else texts.join(
        named, F.expr("doc_id <=> candidate"), "left")
    parts = []
    for place, rule in enumerate(rules):
        wanted = f"array_contains(kinds, '{rule.kind}')" if rule.kind in indexed else (
            "text RLIKE '" + rule.pattern.replace("\\", "\\\\").replace("'", "\\'") + "'")
        parts.append(f"""transform(if({wanted}, {_spans(rule)}, CAST(array() AS array<struct<start: bigint, end: bigint>>)),
            s -> named_struct('start', s.start, 'place', {place}, 'end', s.end, 'kind', '{rule.kind}'))""")
    return texts.selectExpr("doc_id", f"array_sort(concat({', '.join(parts)})) AS spans")


def spans_of(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, int, str]]:
    """What :func:`find_secrets` finds in one text, for a caller that has a single text at hand."""
    return sorted((m.start(), place, m.end(), rule.kind) for place, rule in enumerate(rules)
                  for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.least)
