"""Quality rules as weak supervision: rules vote, and a model of their accuracies decides.

A document is not rejected because one rule objects. Every rule votes good, bad
or nothing; expectation-maximisation learns from all documents how far each
rule can be trusted, and the posterior probability of good quality decides.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

#: Counts that the rules read, in this order.
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_upper", "n_stutter")

_WHITE = b" \t\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))


def _repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more, the first one included."""
    runs = Counter(zip(*(words[i:] for i in range(window))))
    if len(runs) == max(0, len(words) - window + 1):
        return 0
    covered, end = 0, 0
    for start, run in enumerate(zip(*(words[i:] for i in range(window)))):
        if runs[run] > 1:
            covered += start + window - max(end, start)
            end = start + window
    return covered


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """The counts of :data:`STATISTICS` for a UTF-8 text; a null text counts as empty."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITE + _CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, _UPPER)),
        sum(map(bytes.__eq__, words, words[1:])),
    )


def statistics(text: Column) -> Column:
    """Struct column of :data:`STATISTICS` (all long)."""
    kind = pa.struct([(name, pa.int64()) for name in STATISTICS])

    def batch(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t.as_py()) for t in texts]
        columns = zip(*rows) if rows else [[] for _ in STATISTICS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind))

    return F.arrow_udf(batch, ", ".join(f"{name} long" for name in STATISTICS))(text.cast("binary"))


@dataclass(frozen=True)
class Rule:
    """Votes good (1) or bad (0) where its condition holds, and abstains elsewhere.

    A rule that looks for one defect knows nothing about a text without it, so
    it has no vote there. ``trust`` is the accuracy assumed before any document
    is seen; {s} in the condition stands for the statistics.
    """

    name: str
    condition: str
    vote: int
    trust: float


RULES = (
    Rule("signs", "{s}.n_symbols > 0.3 * {s}.n_words", 0, 0.9),
    Rule("repeated_runs", "{s}.n_repeat_words > 0.3 * {s}.n_words", 0, 0.9),
    Rule("repeated_lines", "{s}.n_dup_lines > 0.4 * {s}.n_lines", 0, 0.8),
    Rule("capitals", "{s}.n_upper > 0.3 * {s}.word_chars", 0, 0.9),
    Rule("stutter", "{s}.n_stutter > 0.15 * {s}.n_words", 0, 0.9),
    Rule("word_length", "{s}.word_chars NOT BETWEEN 2 * {s}.n_words AND 14 * {s}.n_words", 0, 0.7),
    Rule("plain", "{s}.n_words > 0 AND {s}.n_symbols + {s}.n_stutter + {s}.n_repeat_words < 0.15 * {s}.n_words"
                  " AND {s}.n_upper < 0.2 * {s}.word_chars", 1, 0.9),
)


def base_failed(stats: str = "stats") -> Column:
    """Too few words to judge, or over a fifth of them in runs that repeat."""
    return F.expr(f"{stats}.n_words < 10 OR 100 * {stats}.n_repeat_words > 20 * {stats}.n_words")


def votes(stats: str = "stats") -> Column:
    """Array column with one vote of each rule."""
    return F.expr("array(" + ", ".join(
        f"CASE WHEN {rule.condition.format(s=stats)} THEN {rule.vote} END" for rule in RULES) + ")")


def estimate_posteriors(patterns: list[tuple[tuple[int | None, ...], int]], trust: list[float], rounds: int = 50
                        ) -> dict[tuple[int | None, ...], float]:
    """Posterior probability of good quality for each pattern of votes, by expectation-maximisation.

    ``patterns`` lists distinct vote patterns with the number of documents that
    show them. The accuracy of a rule is how often it is right when it votes.
    It starts at the rule's ``trust``, is then estimated from how well its votes
    agree with the posterior that all rules lead to, and stays between a coin
    toss and 0.99. Abstentions carry no evidence; without votes it is even.
    """
    if not patterns:
        return {}
    table = np.array([[0 if v is None else 2 * v - 1 for v in p] for p, _ in patterns], float)
    weight = np.array([n for _, n in patterns], float)
    accuracy = np.array(trust, float)
    for _ in range(rounds):
        posterior = 1 / (1 + np.exp(-table @ np.log(accuracy / (1 - accuracy))))
        right = np.where(table > 0, posterior[:, None], np.where(table < 0, 1 - posterior[:, None], 0))
        votes_cast = weight @ np.abs(table)
        accuracy = np.clip((weight @ right + np.array(trust)) / (votes_cast + 1), 0.5, 0.99)
    return {p: float(x) for (p, _), x in zip(patterns, posterior)}


def fit(judged: DataFrame) -> Column:
    """Column with the posterior of each row of ``judged``, whose column ``votes`` holds the rules' votes.

    All rows are counted. Only the count of each vote pattern reaches the
    driver: at most two to the power of the number of rules.
    """
    counts = [(tuple(r["votes"]), r["count"]) for r in judged.groupBy("votes").count().collect()]
    posteriors = estimate_posteriors(sorted(counts, key=repr), [rule.trust for rule in RULES])
    if not posteriors:
        return F.lit(None).cast("double")
    keys = F.create_map(*(x for p, value in posteriors.items() for x in (F.lit(_key(p)), F.lit(value))))
    return keys[F.expr("array_join(votes, ',', '-')")]


def _key(pattern: tuple[int | None, ...]) -> str:
    return ",".join("-" if v is None else str(v) for v in pattern)


def judge_documents(stats: DataFrame) -> DataFrame:
    """``stats`` (any columns and the struct ``stats``) with votes, posterior, base_failed and kept.

    kept is false where the base rules fail, else whether good quality is at
    least as likely as bad. A text without words fails the base rules. Columns
    of these four names are replaced.
    """
    judged = stats.withColumn("votes", votes())
    return judged.withColumn("posterior", fit(judged)).withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("posterior") >= 0.5))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with their columns as they are.

    The verdict depends on the text alone, so repeated rows fare alike and rows
    without a doc_id are judged like the others. The texts are read twice, for
    the model and for the verdict, and never shuffled.
    """
    columns = [F.col(f"doc.{c}") for c in docs.columns]
    stats = docs.select(F.struct(*docs.columns).alias("doc"), statistics(F.col("text")).alias("stats"))
    model = fit(docs.select(statistics(F.col("text")).alias("stats")).select(votes().alias("votes")))
    return stats.withColumn("votes", votes()).where(~base_failed() & (model >= 0.5)).select(*columns)
