"""Text quality by a sparse ensemble of readable rules.

A forest of shallow trees is grown on simple statistics of labelled texts. Every path from a root to a node is a rule,
a conjunction of a few thresholds. A logistic regression with an L1 penalty weighs the rules and drops most; the rest
are compiled into one Spark expression, so that scoring is plain column arithmetic.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.common import stored, text_of

#: The rules are learnt from about this many labelled rows, spread by a hash of the id; all rows are scored.
LABELLED_ROWS = 20_000
TREES, DEPTH, PENALTY, SEED = 20, 3, 0.001, 11

CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
Rule = tuple[tuple[int, str, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Shares and means over the whole text; an empty text counts as one empty word."""
    words, chars = F.split(text, r"\s+"), F.greatest(F.char_length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "words": F.log10(F.size(words)),
        "word_length": F.char_length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "short_words": F.size(F.filter(words, lambda w: F.char_length(w) < 2)) / F.size(words),
        "capitals": share(r"\p{Lu}"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]"),
        "digits": share(r"\p{N}"),
    }


def tree_rules(description: str) -> set[Rule]:
    """The paths of a forest, from the text that Spark describes it by."""
    rules, path = set(), []
    for line in description.splitlines():
        if match := CONDITION.match(line):
            path.append((len(match[1]), (int(match[2]), match[3], float(match[4]))))
            path = [step for step in path[:-1] if step[0] < len(match[1])] + path[-1:]
            rules.add(tuple(condition for _, condition in path))
    return rules


def holds(rule: Rule, names: list[str]) -> Column:
    result = F.lit(True)
    for feature, sign, threshold in rule:
        value = F.col(names[feature])
        result &= value <= threshold if sign == "<=" else value > threshold
    return result


def learn(labelled: DataFrame, names: list[str]) -> Column:
    """The score as an expression over the columns ``names``, from rows that also have a label of 0 or 1."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:  # nothing to tell apart
        return F.lit(float(next(iter(counts), 0.5)))
    rows = labelled.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return F.lit(counts[1.0] / sum(counts.values()))
    fired = labelled.select("label", array_to_vector(F.array(*(holds(r, names).cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50).fit(fired)
    weighed = [(r, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w]
    total = F.lit(float(lasso.intercept))
    for rule, weight in weighed:
        total += F.when(holds(rule, names), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Score every whole text: near 1 where it resembles texts labelled 1, near 0 where those labelled 0.

    ``labels`` (the id and ``label_col``) teach only where ``held_out`` is false; null labels are passed over. With
    labels of one kind that kind is every score, without labels 0.5. Null text counts as empty. Repeated rows are
    scored alike, a null id is carried along, other columns are not read. Columns: the id, held_out, score.
    """
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), text_of(text_col).alias("text"))
    values = statistics(F.col("text"))
    names = list(values)
    rows = stored(text.select("id", "held_out", *(column.cast("double").alias(name) for name, column in values.items())), "text-statistics")
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    one_in = max(1, math.ceil(known.count() / LABELLED_ROWS))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0)
    labelled = stored(rows.where(~F.col("held_out")).join(known, "id").select("label", *names), "labelled-statistics")
    return rows.select(F.col("id").alias(id_col), "held_out", learn(labelled, names).alias("score"))
