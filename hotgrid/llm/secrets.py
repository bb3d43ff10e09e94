"""Find credentials in texts: passwords, access keys, tokens and the like.

Most rules can only match a text that holds certain runs of three characters (trigrams). For
each rule these are derived from its pattern, as alternatives of which one must be there in full. An
inverted index lists the documents of every such trigram; intersecting its lists gives the
documents that a rule has to be tried on. Rules without such trigrams are tried on all documents.
Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from re import _constants as rx
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group that holds the value, and the value's least length."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats that known services and tools give their keys.
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[prs]k_(live|test)_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,2000}\.eyJ[A-Za-z0-9_-]{8,4000}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("url_login", r"://[^\s/:@]{1,100}:[^\s/:@]{1,100}@"),
)

#: Characters of a class that are told apart, and sequences that are followed at once, before they count as unknown.
MAX_CLASS, MAX_PATHS = 8, 256
#: Numbers added up one by one; longer arrays are summed in blocks of this size.
BLOCK = 512

Path = tuple[frozenset[str], str]


def _characters(choice: list) -> list[str] | None:
    """The few characters that a class stands for, or None."""
    found: set[str] = set()
    for op, value in choice:
        low, high = (value, value) if op is rx.LITERAL else value if op is rx.RANGE else (0, 1 << 20)
        if high - low >= MAX_CLASS:
            return None
        found |= {chr(c).lower() for c in range(low, high + 1)}
    return sorted(found) if len(found) <= MAX_CLASS and "".join(found).isascii() else None


def _followed(paths: set[Path], items: Iterable) -> set[Path]:
    """Extend each path (trigrams so far, last two characters) by the items of a parsed pattern."""
    for op, value in items:
        if op in (rx.LITERAL, rx.IN):
            characters = _characters([(op, value)] if op is rx.LITERAL else value)
            if characters is None:
                paths = {(seen, "") for seen, _ in paths}
            else:
                longer = [(seen, tail + c) for seen, tail in paths for c in characters]
                paths = {(seen | {run}, run[1:]) if len(run) == 3 else (seen, run) for seen, run in longer}
        elif op is rx.BRANCH:
            paths = set().union(*(_followed(paths, branch) for branch in value[1]))
        elif op is rx.SUBPATTERN:
            paths = _followed(paths, value[3])
        elif op in (rx.MAX_REPEAT, rx.MIN_REPEAT, rx.POSSESSIVE_REPEAT):
            least, most, item = value
            for _ in range(min(least, 3)):
                paths = _followed(paths, item)
            if (least, most) == (0, 1):
                paths = paths | _followed(paths, item)
            elif most > min(least, 3):
                paths = {(seen, "") for seen, _ in paths}
        elif op not in (rx.AT, rx.ASSERT, rx.ASSERT_NOT):
            paths = {(seen, "") for seen, _ in paths}
        if len(paths) > MAX_PATHS:
            paths = {(frozenset.intersection(*(seen for seen, _ in paths)), "")}
    return paths


def mandatory_trigrams(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams: a text that matches holds all trigrams of one of them.

    Empty if the pattern can match without any.
    """
    found = {seen for seen, _ in _followed({(frozenset(), "")}, _parser.parse(pattern))}
    if frozenset() in found:
        return []
    return sorted(sorted(seen) for seen in found if not any(other < seen for other in found))


def postings(docs: DataFrame, trigrams: Iterable[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index: a row (trigram, id) for every document that holds one of the trigrams in any case."""
    held = _with(F.lower(f"`{text_col}`"), lambda low: F.array_compact(
        F.array(*(F.when(low.contains(t), t) for t in sorted(set(trigrams))))))
    # An outer explode, as Spark would otherwise look up the trigrams once more to leave out documents without any.
    found = docs.select(F.col(f"`{id_col}`").alias("id"), F.explode_outer(held).alias("trigram"))
    return found.where("trigram IS NOT NULL").select("trigram", "id")


def candidates(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """(id, kinds): for every document, the kinds whose trigrams it holds."""
    terms = [(kind, i, len(of), t) for kind, alternatives in queries.items() for i, of in enumerate(alternatives) for t in of]
    wanted = index.sparkSession.createDataFrame(terms, "kind string, alternative int, needed int, trigram string")
    met = index.join(F.broadcast(wanted), "trigram").groupBy("id", "kind", "alternative", "needed").count()
    return met.where("count >= needed").groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(numbers: Column) -> Column:
    """Sums of the first 1, 2, 3... numbers of a non-empty array, by blocks."""
    zero = F.lit(0).cast("long")

    def block(i: Column) -> Column:
        sums = F.aggregate(F.slice(numbers, i * BLOCK + 1, BLOCK), F.array(zero),
                           lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
        return _with(sums, lambda s: F.slice(s, F.lit(2), F.size(s) - 1))

    def shifted(blocks: Column) -> Column:
        def before(i: Column) -> Column:
            return F.aggregate(F.slice(blocks, F.lit(1), i), zero, lambda total, b: total + F.element_at(b, -1))
        return F.flatten(F.transform(blocks, lambda b, i: _with(before(i), lambda add: F.transform(b, lambda x: x + add))))

    last = F.floor((F.size(numbers) - 1) / BLOCK).cast("int")
    return _with(F.transform(F.sequence(F.lit(0), last), block), shifted)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Where a rule matches: an array of (start, order, end, kind), counted in characters."""
    pattern = F.lit(rule.pattern)
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")

    def located(found: Column) -> Column:
        # A match ends after all the matches up to it and the pieces of text before them.
        between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
        steps = F.zip_with(between, found, lambda gap, hit: (F.length(gap) + F.length(hit)).cast("long"))
        ends = _with(steps, _running_sums)
        values = F.regexp_extract_all(text, pattern, F.lit(rule.value)) if rule.value else found
        spans = F.zip_with(F.zip_with(ends, found, lambda end, hit: F.struct(end.alias("end"), F.length(hit).alias("n"))),
                           values, lambda at, value: F.when(F.length(value) >= rule.least, F.struct(
                               (at["end"] - at["n"]).alias("start"), F.lit(order).alias("order"), at["end"].alias("end"),
                               F.lit(rule.kind).alias("kind"))))
        return F.when(F.size(found) > 0, F.array_compact(spans)).otherwise(none)

    return _with(F.regexp_extract_all(text, pattern, F.lit(0)), located)


def find_secrets(docs: DataFrame, rules: Iterable[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and `secrets`: the spans (start, order, end, kind) that the rules match, by start, then by rule.

    Positions count characters from 0; the end is exclusive. Matches of one rule do not overlap. Null and
    empty texts have none; rows with equal or null ids are each searched; other columns are ignored.
    """
    rules = tuple(rules)
    queries = {r.kind: mandatory_trigrams(r.pattern) for r in rules}
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    index = postings(rows, {t for of in queries.values() for alternative in of for t in alternative}, id_col, "text")
    likely = candidates(index, queries)
    joined = rows.join(likely, rows[id_col].eqNullSafe(likely["id"]), "left")
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    found = [_spans(F.col("text"), r, i) if not queries[r.kind] else
             F.when(F.array_contains("kinds", r.kind), _spans(F.col("text"), r, i)).otherwise(none)
             for i, r in enumerate(rules)]
    return joined.select(rows[id_col], F.array_sort(F.concat(*found)).alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of the three basic kinds, a digest of these, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    basic = [r.kind for r in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in basic),
        F.sha2(listed(F.filter("secrets", lambda s: s["order"] < len(basic))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
