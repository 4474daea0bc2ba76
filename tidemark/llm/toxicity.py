r"""Score texts for toxicity by the clauses in them, not by single words.

A cascade of finite-state steps reads each clause.  The first ones rewrite words
as tags: insults, threats, targets, negations and verbs of reported speech.  The last
one matches patterns of tags and gives the clause a kind: an insult aimed at
someone weighs differently from one that is negated or quoted.  A text's score is a
logistic function of how many clauses of each kind it has.

The insults are word beginnings found in labelled texts, and the kinds' weights
are fitted to the same texts, so the grammar learns any language it has labels for.
"""

from __future__ import annotations

import heapq
import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.sources.tables import read_table

TOXIC = 0.7  # texts that score at least this much are toxic
MAX_LABELLED = 20_000  # labelled texts the model is fitted on at most, picked by a hash of their id
LONGEST_STEM = 12
STEMS_PER_TEXT, FEWEST_TEXTS = 3, 4  # a stem is kept if so many toxic texts have fewer than three others
LEAST_RATIO = 4  # a stem's share of the toxic texts over its share of the clean ones

# Common words of the four tag classes besides insults, in English, French, German and Spanish.
THREATS = "kill hurt destroy beat shoot burn stab tuer frapper töten schlagen matar golpear"
TARGETS = "you your he she they them these those tu toi vous ils elles du dich ihr sie usted ustedes ellos ellas"
NEGATIONS = "not never no isn't aren't don't wasn't pas jamais nicht kein keine nie nunca jamás"
REPORTING = "said says wrote writes quoted called claims dit écrit sagte schrieb dijo escribió"

# Kinds of clauses as patterns of tags, the first that matches counts: i insult, h threat, t target, n negation,
# r reported speech, . any other word.
CLAUSES = {
    "reported": r"r.*[ih]",
    "negated": r"n.{0,2}[ih]",
    "threat": r"h.{0,3}t|t.{0,3}h",
    "aimed": r"t.{0,3}i|i.{0,3}t",
    "plain": r"i",
}
KINDS = tuple(CLAUSES)


@dataclass(frozen=True)
class Grammar:
    """Insult stems (words beginning with them are insults) and the weight of each kind of clause."""

    stems: tuple[str, ...]
    weights: tuple[float, ...] = (0.0,) * len(KINDS)
    bias: float = 0.0


def clause_counter(stems: tuple[str, ...]):
    """A function that counts a text's clauses of each kind; an insulting clause counts once per insult."""
    insult = "|".join(map(re.escape, sorted(stems, key=len, reverse=True))) or "(?!)"
    tags = {w: tag for tag, words in zip("htnr", (THREATS, TARGETS, NEGATIONS, REPORTING)) for w in words.split()}
    trigger = re.compile(rf"\b(?:{insult}|(?:{'|'.join(THREATS.split())})\b)")
    is_insult = re.compile(insult)
    breaks, words = re.compile(r"[.!?;:\n]+"), re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
    patterns = [re.compile(p) for p in CLAUSES.values()]

    def count(text: str) -> list[int]:
        counts = [0] * len(KINDS)
        text = text.lower()
        if not trigger.search(text):
            return counts
        for clause in breaks.split(text):
            if not trigger.search(clause):
                continue
            tagged = "".join(tags.get(w) or ("i" if is_insult.match(w) else ".") for w in words.findall(clause))
            for kind, pattern in enumerate(patterns):
                if pattern.search(tagged):
                    counts[kind] += max(1, tagged.count("i"))
                    break
        return counts

    return count


def clause_counts(text: Column, stems: tuple[str, ...]) -> Column:
    """The text's number of clauses of each kind."""

    @F.pandas_udf("array<double>")
    def counted(texts: pd.Series) -> pd.Series:
        count = clause_counter(stems)
        return texts.map(lambda t: count(t or ""))

    return counted(text)


def _surprise(toxic: float, clean: float, prior: float) -> float:
    """How unlikely it is that so many of a stem's texts are toxic by chance, as minus the log of a bound."""
    share = toxic / (toxic + clean)
    return toxic * math.log(share / prior) + (clean * math.log((1 - share) / (1 - prior)) if clean else 0.0)


def _stems(labelled: DataFrame) -> tuple[str, ...]:
    """Word beginnings that tell toxic texts (``text``, ``toxic``, each text once) from others, most telling first.

    Clean texts may have them too, as they quote or deny insults; the kinds of clauses tell these apart.
    Words of a text with many near copies look telling too; they are left out once its texts have enough other stems.
    """
    totals = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ()
    prior = totals[1] / (totals[0] + totals[1])
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) >= 3)
    lengths = lambda w: F.sequence(F.lit(3), F.least(F.length(w), F.lit(LONGEST_STEM)))
    stems = F.flatten(F.transform(words, lambda w: F.transform(lengths(w), lambda n: F.substring(w, F.lit(1), n))))
    rows = labelled.select(F.xxhash64("text").alias("id"), "toxic", F.explode(F.array_distinct(stems)).alias("stem"))
    by_stem = rows.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    # a chance of under one in a million, or eight toxic texts and no clean one
    toxic, clean, share = F.col("toxic"), F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = toxic * F.log(share / prior) + F.when(clean > 0, clean * F.log((1 - share) / (1 - prior))).otherwise(0.0)
    enough = min(-math.log(1e-6), -8 * math.log(prior)) - 1e-9
    ratio = LEAST_RATIO * totals[1] / totals[0]  # toxic texts needed for each clean one
    sure = by_stem.where((toxic >= FEWEST_TEXTS) & (toxic >= ratio * clean)).where(surprise >= enough)
    sure = stored(sure, "toxicity-stems")
    # a stem in the same texts as one a letter longer adds nothing
    shorter = sure.select(F.expr("left(stem, length(stem) - 1)").alias("stem"), "toxic", "clean")
    candidates = sure.join(shorter, ["stem", "toxic", "clean"], "left_anti")
    # at most MAX_LABELLED texts, as numbers
    found = rows.where("toxic = 1").select("id", "stem").join(candidates.select("stem", "clean"), "stem")
    found = found.groupBy("stem", "clean").agg(F.collect_list("id").alias("ids")).toArrow()
    lists = found.column("ids").combine_chunks()
    _, places = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    ends = np.cumsum(lists.value_lengths().to_numpy())[:-1]
    texts = dict(zip(found.column("stem").to_pylist(), np.split(places, ends)))
    quoted = dict(zip(found.column("stem").to_pylist(), found.column("clean").to_pylist()))
    covers = np.zeros(places.max(initial=-1) + 1, dtype=int)

    chosen: list[str] = []
    queue = [(-_surprise(len(ids), quoted[stem], prior), -len(stem), stem) for stem, ids in texts.items()]
    heapq.heapify(queue)
    while queue:
        gain, _, stem = heapq.heappop(queue)
        if any(stem.startswith(s) or s.startswith(stem) for s in chosen):
            continue
        left = texts[stem][covers[texts[stem]] < STEMS_PER_TEXT]
        if len(left) < max(FEWEST_TEXTS, ratio * quoted[stem]):
            continue
        now = _surprise(len(left), quoted[stem], prior)
        if quoted[stem] and now < enough:  # what clean texts have too must still tell the remaining ones apart
            continue
        if now < -gain:  # others may now tell more
            heapq.heappush(queue, (-now, -len(stem), stem))
            continue
        chosen.append(stem)
        covers[left] += 1
    return tuple(chosen)


def fit_grammar(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Grammar:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1; other values are ignored) of ``docs``.

    Copies of a text count once, with the label that most of them have.
    Without texts of both labels nothing can be learned: there are no stems and every text scores one half.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = min(1.0, max_labelled / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    toxic = (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    labelled = stored(texts.join(labels, "doc_id").groupBy("text").agg(toxic), "toxicity-labelled")
    stems = _stems(labelled)
    if not stems:
        return Grammar(())
    rows = labelled.select(
        array_to_vector(_scaled(clause_counts(F.col("text"), stems))).alias("features"), F.col("toxic").cast("double").alias("label")
    )
    fitted = LogisticRegression(regParam=1e-4, standardization=False, maxIter=100).fit(rows)
    return Grammar(stems, tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def _scaled(clauses: Column) -> Column:
    """Counts on a scale where the first clause matters most."""
    return F.transform(clauses, lambda n: n / (n + 0.25))


def toxicity(text: Column, grammar: Grammar) -> Column:
    """A text's score, 0 to 1, higher for more toxic; null and empty texts hold no clause."""
    weights = F.array(*map(F.lit, grammar.weights))
    weighted = F.zip_with(_scaled(clause_counts(text, grammar.stems)), weights, lambda n, w: n * w)
    return 1 / (1 + F.exp(-F.aggregate(weighted, F.lit(grammar.bias), lambda total, x: total + x)))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the ids, never learned from."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 3 == 1


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of held-out documents are not used."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    grammar = fit_grammar(docs, labels.where(~held_out()))
    scores = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), grammar).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
