"""Find passwords, keys and tokens, reading closely only texts that can hold them.

As in code search, each rule's regular expression is turned into a Boolean
query over trigrams that any match must contain. An inverted index over those
trigrams gives each rule its candidates; only they are searched with the
expression itself. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.spans import count_of, find_spans, listed, no_spans, rank_of
from ridelake.sources.tables import read_table

#: Hash values that stand for the ids of candidates; the broadcast table of candidates never has more rows.
ID_MARKS = 1 << 18


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX_STRING = Rule("hex", r"[0-9a-f]{24,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----")
SIGNED_TOKEN = Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
BASE_RULES = [ASSIGNED, ACCESS_KEY, HEX_STRING]
RULES = [*BASE_RULES, PRIVATE_KEY, SIGNED_TOKEN]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of a match, each as the trigrams in lower case that it must contain.

    An alternative without trigrams is an empty set: its matches can be anywhere.
    """
    return [frozenset(run[k:k + 3] for run in runs for k in range(len(run) - 2)) for runs in _literals(
        regex_parser.parse(pattern))]


def _literals(tree) -> list[tuple[str, ...]]:
    """The ways to match a parsed expression, each as its runs of fixed characters."""
    ways = [("",)]
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL":
            parts = [(chr(value).lower(),)]
        elif name == "SUBPATTERN":
            parts = _literals(value[3])
        elif name == "BRANCH":
            parts = [way for branch in value[1] for way in _literals(branch)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[:2] == (0, 1) and len(value[2]) == 1 \
                and str(value[2][0][0]) == "LITERAL":
            parts = [("",), *_literals(value[2])]
        else:
            parts = [("", "")]  # anything may stand here
        ways = [(*a[:-1], a[-1] + b[0], *b[1:]) for a in ways for b in parts]
    return ways


def rule_candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document that some indexed rule may match, the kinds of those rules.

    The index has a row for each document and trigram of any rule that its
    text contains; a rule's query intersects the rows of each alternative.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for query in queries.values() for way in query for t in way})
    lower = docs.select("doc_id", F.lower("text").alias("text"))  # a column of its own, so that it is made once for all trigrams
    postings = lower.select("doc_id", F.explode(F.array_compact(F.array(
        *(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))).alias("trigram"))
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))

    def has_all(way: frozenset[str]) -> Column:
        wanted = F.array(*map(F.lit, sorted(way)))
        return F.size(F.array_intersect("trigrams", wanted)) == len(way)

    kinds = F.array_compact(F.array(*(
        F.when(F.greatest(*map(has_all, query), F.lit(False)), F.lit(kind)) for kind, query in queries.items())))
    return held.select(F.col("doc_id").alias("of"), kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of secrets per document: ``doc_id``, ``text`` and ``spans``.

    Spans of one rule are leftmost first and do not overlap; spans of
    different rules may. They are sorted by start and then by the order of
    the rules, and count code points. A null text counts as empty and has no
    spans. Every row gives a row.

    Texts stay where they are: the index says for each hash value of an id
    which rules its documents may match, and only this small table travels.
    Rows with one hash value share their rules, which changes no result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    indexed = [r for r in rules if all(trigram_query(r.pattern))]

    def mark(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(ID_MARKS))

    candidates = rule_candidates(docs, indexed).select(mark("of").alias("mark"), F.explode("kinds").alias("kind")) \
        .groupBy("mark").agg(F.collect_set("kind").alias("kinds"))
    found = docs.withColumn("mark", mark("doc_id")).join(F.broadcast(candidates), "mark", "left")

    def spans(rule: Rule) -> Column:
        every = find_spans(F.col("text"), rule.kind, rule.pattern)
        if rule.group:
            every = F.filter(every, lambda s: F.length(F.regexp_extract(s["found"], rule.pattern, rule.group)) >= rule.least)
        if rule not in indexed:
            return every
        return F.when(F.array_contains("kinds", rule.kind), every).otherwise(no_spans())

    kinds = [r.kind for r in rules]
    ordered = F.array_sort(F.transform(F.concat(*map(spans, rules)), lambda s: F.struct(
        s["start"].alias("start"), rank_of(s["kind"], kinds).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", "text", ordered.alias("spans"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents: counts per kind, a digest of the basic kinds and all spans."""
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *(count_of(F.col("spans"), r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
