"""Secret scanning behind a trigram index.

A rule is its regex.  From the regex follows a Boolean query of trigrams that every
match contains; documents are indexed by those trigrams, postings are intersected,
and the regex runs on the candidates alone.  A rule without mandatory trigrams scans
every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache, reduce
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickyard.llm.common import ascii_lower, slim

#: Only A-Z have a lower case here, as in the index.
LOWER = {c: c + 32 for c in range(65, 91)}
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``regex`` keeps to the syntax that Java and Python share;
    ``value`` is the group whose length must reach ``least``."""

    kind: str
    regex: str
    value: int = 0
    least: int = 0


ASSIGN = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    value=2,
    least=8,
)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", least=16)
HEX = Rule("hex", r"[0-9a-f]{32,}")
#: The kinds that every scan counts, in the order in which ties are listed.
BASE_RULES = (ASSIGN, ACCESS, HEX)
#: Further well-known credential forms.
MORE_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES


#: Largest number of alternatives followed through a regex, and of characters of a class.
MOST_WAYS, MOST_CHARACTERS = 200, 8
#: One way through a regex: the literal pieces passed so far, the last one still open.
Way = tuple[str, ...]


def _characters(members: list) -> list[str] | None:
    """The characters of a class such as ``[abc]``, if they are few and listed."""
    if all(str(op) == "LITERAL" for op, _ in members) and len(members) <= MOST_CHARACTERS:
        return [chr(c) for _, c in members]
    return None


def _follow(ways: set[Way], parsed) -> set[Way]:
    """Extend all ways by a parsed part of a regex; what isn't literal ends the open piece."""
    for op, value in parsed:
        before, name = ways, str(op)
        ended = {(*w, "") if w[-1] else w for w in before}
        characters = [chr(value)] if name == "LITERAL" else _characters(value) if name == "IN" else None
        if characters:
            ways = {(*w[:-1], w[-1] + c) for w in before for c in characters}
        elif name == "BRANCH":
            ways = set().union(*(_follow(before, branch) for branch in value[1]))
        elif name == "SUBPATTERN":
            ways = _follow(before, value[3])
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, body = value
            if (least, most) == (0, 1):
                ways = before | _follow(before, body)
            elif least:  # the first round follows what was before, the last one opens what comes
                ways = _follow({(*w, "") for w in _follow(before, body)}, body)
            else:
                ways = ended
        elif name != "AT":
            ways = ended
        if len(ways) > MOST_WAYS:
            ways = ended if len(ended) <= MOST_WAYS else {("",)}
    return ways


@cache
def trigram_query(regex: str) -> list[list[str]]:
    """Any of these sets of trigrams is in every lower-cased text that the regex matches;
    no sets: nothing is mandatory."""
    try:
        parsed = _parser.parse(regex)
    except re.error:  # syntax that only Spark's regexes have
        return []
    pieces = [[p.translate(LOWER) for p in way] for way in _follow({("",)}, parsed)]
    sets = {frozenset(p[i : i + 3] for p in way for i in range(len(p) - 2)) for way in pieces}
    return sorted(sorted(s) for s in sets if not any(other < s for other in sets)) if frozenset() not in sets else []


def postings(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``trigram, doc_id, text_key``: the index over the trigrams that the rules ask for."""
    asked = sorted({t for r in rules for clause in trigram_query(r.regex) for t in clause})
    found = F.filter(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in asked)), lambda t: t.isNotNull())
    return (
        docs.select("doc_id", "text_key", ascii_lower(F.col("text")).alias("lower"))
        .select("doc_id", "text_key", F.explode(found).alias("trigram"))
    )


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id, text_key, kinds``: the rules whose trigram query a document answers."""

    def answers(clause: list[str]) -> Column:
        return reduce(Column.__and__, (F.array_contains("trigrams", t) for t in clause))

    hit = [
        F.when(reduce(Column.__or__, map(answers, trigram_query(r.regex))), F.lit(r.kind))
        for r in rules
        if trigram_query(r.regex)
    ]
    return (
        postings(docs, rules)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("doc_id", "text_key", F.filter(F.array(*hit), lambda k: k.isNotNull()).alias("kinds"))
        .where(F.size("kinds") > 0)
    )


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches as structs ``start, rank, kind, end``, leftmost and not overlapping.

    Positions count characters; they follow from the lengths of the matches and
    of the text between them."""
    regex = F.lit(rule.regex)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.regex, -1), F.length),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length),
        F.transform(F.regexp_extract_all(text, regex, F.lit(rule.value)), F.length),
    )

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + part["0"]
        end = begin + part["1"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        long_enough = part["2"] >= rule.least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(acc["out"], F.array(span))).otherwise(acc["out"]).alias("out"))

    empty = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), empty.alias("out"))
    matched = F.filter(parts, lambda p: p["1"].isNotNull())
    return F.aggregate(matched, start, step, lambda acc: acc["out"])


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document with its secrets.

    Returns ``doc_id, text_key, text, spans``, one row per input row; ``spans``
    is an array of ``start, rank, kind, end`` by start and then by the rules'
    order (characters, end exclusive).  Null texts are empty and have none.
    Spans of different kinds may overlap.
    """
    texts = slim(docs)
    found = candidates(texts, rules).withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    joined = texts.join(found, texts["doc_id"].eqNullSafe(found["hit_id"]) & (texts["text_key"] == found["hit_key"]), "left")
    none = F.array().cast(SPANS)
    each = [
        F.when(F.array_contains("kinds", r.kind), rule_spans(F.col("text"), r, i)).otherwise(none)
        if trigram_query(r.regex)
        else rule_spans(F.col("text"), r, i)
        for i, r in enumerate(rules)
    ]
    return joined.select("doc_id", "text_key", "text", F.array_sort(F.concat(*each)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
