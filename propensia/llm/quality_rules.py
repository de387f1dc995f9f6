"""Quality rules: decision lists of threshold conjunctions learned from labelled text statistics.

Everything here is DataFrame and SQL work. Sequential covering runs on binned
statistics: each growth step is one aggregation over the labelled rows, so the
driver only sees counts per feature, bin and label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.session import materialize

_SPACES = r"concat(' ', char(9), char(10), char(11), char(12), char(13))"

# w: the words of a text, h8: hashes of its windows of eight words. A one-element
# array binds a value to a name, so that it is computed once per text.
_REPEATED_WORDS = """
CASE WHEN size(w) < 8 THEN 0L ELSE
  transform(array(transform(w, x -> xxhash64(x))), h1 ->
  transform(array(transform(h1, (x, i) -> xxhash64(x, get(h1, i + 1)))), h2 ->
  transform(array(transform(h2, (x, i) -> xxhash64(x, get(h2, i + 2)))), h4 ->
  transform(array(slice(transform(h4, (x, i) -> xxhash64(x, get(h4, i + 4))), 1, size(w) - 7)), h8 ->
    CASE WHEN size(array_distinct(h8)) = size(h8) THEN 0L ELSE
      aggregate(
        transform(array(sort_array(transform(h8, (x, i) -> struct(x AS h, i AS i)))), s ->
          sort_array(transform(
            filter(s, (e, i) -> coalesce(e.h = get(s, i - 1).h, false) OR coalesce(e.h = get(s, i + 1).h, false)),
            e -> e.i)))[0],
        struct(0L AS covered, -8 AS last),
        (a, p) -> struct(a.covered + least(8, p - a.last) AS covered, p AS last),
        a -> a.covered)
    END)[0])[0])[0])[0]
END
"""

_STATISTICS = f"""
transform(array(struct(
    CASE WHEN btrim({{text}}, {_SPACES}) = '' THEN array()
         ELSE split(btrim({{text}}, {_SPACES}), '[\\\\x20\\\\x09-\\\\x0D]+') END AS w,
    filter(split({{text}}, '\\n'), l -> btrim(l, {_SPACES}) != '') AS lines)), t ->
  transform(array(t.w), w -> struct(
    CAST(size(w) AS bigint) AS n_words,
    CAST(length(array_join(w, '')) AS bigint) AS word_chars,
    CAST(length(regexp_replace({{text}}, '[^#*$%&|<>]+', '')) AS bigint) AS n_symbols,
    CAST(size(t.lines) - size(array_distinct(t.lines)) AS bigint) AS n_dup_lines,
    CAST({_REPEATED_WORDS} AS bigint) AS n_repeat_words,
    CAST(length(regexp_replace({{text}}, '[^A-Z]+', '')) AS bigint) AS n_capitals,
    CAST(size(t.lines) AS bigint) AS n_lines))[0])[0]
"""

FEATURES = {
    "n_words": "CAST({s}.n_words AS double)",
    "mean_word_chars": "{s}.word_chars / greatest({s}.n_words, 1L)",
    "symbols_per_word": "{s}.n_symbols / greatest({s}.n_words, 1L)",
    "capitals_per_char": "{s}.n_capitals / greatest({s}.word_chars, 1L)",
    "dup_line_share": "{s}.n_dup_lines / greatest({s}.n_lines, 1L)",
    "repeat_word_share": "{s}.n_repeat_words / greatest({s}.n_words, 1L)",
}


def text_statistics(text: str = "text") -> Column:
    """Struct of counts over one whole text; a null text has no words.

    ``n_repeat_words`` counts words inside windows of eight words that occur
    at least twice in the text; ``n_dup_lines`` counts lines equal to an
    earlier line that holds a word.
    """
    return F.expr(_STATISTICS.format(text=f"coalesce({text}, '')"))


def base_failed(stats: str) -> Column:
    """Plain limits: fewer than 20 words, or over 30 % of the words in repeated windows."""
    return F.expr(f"{stats}.n_words < 20 OR 100 * {stats}.n_repeat_words > 30 * {stats}.n_words")


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold`` if ``below``."""

    feature: str
    threshold: float
    below: bool

    def sql(self, stats: str) -> str:
        return f"({FEATURES[self.feature].format(s=stats)}) {'<' if self.below else '>='} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejecting rules; a text that no rule covers is kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def matched_rule(self, stats: str) -> Column:
        """Number of the first rule that covers the text, from 1; null if none does."""
        whens = " ".join(
            f"WHEN {' AND '.join(c.sql(stats) for c in rule)} THEN {k}" for k, rule in enumerate(self.rules, 1)
        )
        return F.expr(f"CASE {whens} END").cast("int") if whens else F.lit(None).cast("int")


def _counts(rows: DataFrame) -> dict[tuple[str, int], list[int]]:
    """Kept and rejected labels per feature and bin: one aggregation over the labelled rows."""
    pairs = rows.select("bad", F.explode("bins").alias("feature", "bin"))
    found = pairs.groupBy("feature", "bin").agg(F.sum(1 - F.col("bad")), F.sum("bad")).collect()
    return {(r[0], r[1]): [r[2], r[3]] for r in found}


def _best_condition(counts: dict, cuts: dict[str, list[float]], total: tuple[int, int]) -> tuple[float, Condition | None]:
    """The condition with the largest information gain for the rejected label."""

    def purity(good: int, bad: int) -> float:
        return math.log2(bad / (good + bad))

    best: tuple[float, Condition | None] = (0.0, None)
    for feature, edges in sorted(cuts.items()):
        good = bad = 0
        for k, edge in enumerate(edges):
            g, b = counts.get((feature, k), (0, 0))
            good, bad = good + g, bad + b
            for g, b, below in ((good, bad, True), (total[0] - good, total[1] - bad, False)):
                if b and (gain := b * (purity(g, b) - purity(*total))) > best[0] + 1e-9:
                    best = gain, Condition(feature, edge, below)
    return best


def fit_decision_list(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, bins: int = 24, min_precision: float = 0.9
) -> DecisionList:
    """Learn rejecting rules from rows ``(key, stats, quality)``, where quality 0 is bad.

    Two thirds of the rows grow each rule condition by condition; the rest prune
    it to its most precise prefix. Covering ends when a pruned rule is wrong on
    over ``1 - min_precision`` of the pruning rows it covers. Rows with a null
    label or key are ignored; without both labels the list is empty.
    """
    features = {name: F.expr(sql.format(s="stats")) for name, sql in FEATURES.items()}
    rows = materialize(
        labelled.where("quality IN (0, 1) AND key IS NOT NULL").select(
            F.expr("pmod(xxhash64(key), 3) = 0").alias("held"),
            F.expr("1 - quality").cast("long").alias("bad"),
            *(c.alias(name) for name, c in features.items()),
        )
    )
    shares = [k / bins for k in range(1, bins)]
    found = rows.groupBy("bad").agg(*(F.percentile_approx(name, shares, 2000).alias(name) for name in features)).collect()
    if len(found) < 2:
        return DecisionList(())
    cuts = {name: sorted({float(x) for r in found for x in r[name]}) for name in features}

    def bin_of(name: str) -> Column:
        value = F.col(name)
        return F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda edge: edge <= value))

    binned = F.create_map(*(x for name in cuts for x in (F.lit(name), bin_of(name))))
    rows = materialize(rows.select("held", "bad", binned.alias("bins")))

    def covered(rule: list[Condition]) -> Column:
        out = F.lit(True)
        for c in rule:
            at = cuts[c.feature].index(c.threshold)
            out = out & ((F.col("bins")[c.feature] <= at) if c.below else (F.col("bins")[c.feature] > at))
        return out

    rules: list[tuple[Condition, ...]] = []
    left = rows
    while len(rules) < max_rules:
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            counts = _counts(left.where(~F.col("held")).where(covered(rule)))
            first = [v for (name, _), v in counts.items() if name == "n_words"]
            total = sum(v[0] for v in first), sum(v[1] for v in first)
            if not all(total):
                break
            _, condition = _best_condition(counts, cuts, total)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        prefixes = [rule[: k + 1] for k in range(len(rule))]
        sums = [F.sum(F.when(covered(p), v)) for p in prefixes for v in (1 - F.col("bad"), F.col("bad"))]
        got = [x or 0 for x in left.where("held").agg(*sums).first()]
        precision = [got[2 * k + 1] / max(1, got[2 * k] + got[2 * k + 1]) for k in range(len(prefixes))]
        best = max(range(len(prefixes)), key=lambda k: (precision[k], -k))
        if precision[best] < min_precision:
            break
        rules.append(tuple(prefixes[best]))
        left = left.where(~covered(prefixes[best]))
    return DecisionList(tuple(rules))


def learn_from(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, DecisionList]:
    """Statistics of all documents (doc_id, stats), and the rules that their labels teach."""
    stats = materialize(documents.select("doc_id", text_statistics().alias("stats")))
    labelled = stats.join(labels.select("doc_id", "quality").dropDuplicates(), "doc_id")
    return stats, fit_decision_list(labelled.withColumnRenamed("doc_id", "key"))


def reject_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base limits and every learned rule, with all their columns.

    A null or empty text has no words and is rejected.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality").dropDuplicates()
    taught = documents.select("doc_id", "text").join(known, "doc_id").select(F.col("doc_id").alias("key"), "quality", text_statistics().alias("stats"))
    rules = fit_decision_list(materialize(taught))
    judged = documents.select(F.struct("*").alias("row"), text_statistics().alias("stats"))
    keep = ~base_failed("stats") & rules.matched_rule("stats").isNull()
    return judged.where(keep).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document: base limits first, then the rules learned from ``labels``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    stats, rules = learn_from(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    judged = stats.select("doc_id", "stats", base_failed("stats").alias("base_failed"), rules.matched_rule("stats").alias("rule"))
    return judged.select(
        "doc_id",
        *(f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"),
        "rule",
    )
