"""Toxicity scoring with a weighted finite-state grammar over clauses.

Each word is read as a symbol: insult, threat, target, negation, report ("said", "called") or other.
Five small transducers, one for each of these, describe how symbols act together: an insult counts in
part on its own and in full when a target stands near it, a threat counts only near a target, and a
negation or a reporting verb before either weakens it. They are composed once into a single
deterministic machine, which reads a text's symbols clause by clause; a text is scored by its matched
patterns, not by isolated words. A logistic curve turns a text's evidence into a score.

Word weights come from labelled texts: all labelled rows are counted, and a word's weight is its log
odds between toxic and clean texts. Word beginnings are counted alike, so inflected forms that were
never labelled still carry weight. A threat weighs as much as the lexicon's median insult. The lexicon
keeps the strongest entries, at most ``entries``, and the curve is fitted on at most ``fit_rows``
labelled texts chosen by a hash of their ids.

Defined cases: null and empty texts hold no clause and get the curve's lowest score; rows labelled
null are not learned from; a document labelled both ways counts as toxic; repeated rows score alike;
without any toxic label every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import lower_ascii, words_of

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

#: Threats, targets, negations and reporting verbs in English, German, French and Spanish.
SYMBOL_WORDS = {
    THREAT: "kill hurt destroy burn beat shoot töten umbringen schlagen tuer frapper matar golpear",
    TARGET: "you your they them he she her him his du dich ihr euch tu toi vous vosotros usted ustedes",
    NEGATION: "not never no isn't aren't don't nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says called wrote quoted claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
#: How many words a target, negation or report reaches.
REACH = 3
WEAKENED = 0.3
#: How much an insult or threat counts near a target, and the share of it that is left without one.
AIMED, ALONE = 1.25, {INSULT: 0.4, THREAT: 0.0}
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)*[.!?;,:\n]?")
_BEGINNINGS = (4, 5, 6)


def remembering(symbol: int) -> dict[tuple[int, int], int]:
    """A transducer that tells for ``REACH`` words that ``symbol`` was read: its moves between the numbers
    of words left, by the symbol read."""
    return {(left, read): REACH if read == symbol else max(0, left - 1) for left, read in product(range(REACH + 1), range(6))}


def composed() -> tuple[list[list[int]], list[list[tuple[float, float]]]]:
    """The five transducers read together: by state and symbol, the next state and two factors.

    An insult or threat adds its weight times the first factor at once, and times the second one when a
    target follows in reach. A target's first factor tells whether there is something in reach to add.
    """
    parts = [remembering(symbol) for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT)]
    states = {s: i for i, s in enumerate(product(range(REACH + 1), repeat=len(parts)))}
    following, factors = [], []
    for state in states:
        insult, threat, target, negation, report = (left > 0 for left in state)
        aimed = AIMED * WEAKENED ** (negation + report)
        now = {kind: aimed if target else aimed * alone for kind, alone in ALONE.items()}
        row = [(0.0, 0.0)] * 6
        row[INSULT], row[THREAT] = ((now[kind], aimed - now[kind]) for kind in (INSULT, THREAT))
        row[TARGET] = (float(insult or threat), 0.0)
        following.append([states[tuple(moves[left, read] for left, moves in zip(state, parts))] for read in range(6)])
        factors.append(row)
    return following, factors


class Grammar:
    """The composed machine with a learned lexicon of weighted words and beginnings."""

    def __init__(self, lexicon: dict[str, float]):
        self.following, self.factors = composed()
        self.threat = float(np.median(list(lexicon.values())))
        self.words = {w: weight for w, weight in lexicon.items() if not w.endswith("*")}
        self.beginnings = {w[:-1]: weight for w, weight in lexicon.items() if w.endswith("*")}
        self.symbols = {w: symbol for symbol, listed in SYMBOL_WORDS.items() for w in listed.split()}
        self.read: dict[str, tuple[int, float]] = {}

    def symbol(self, word: str) -> tuple[int, float]:
        """A word's symbol and weight; the weight of an insult is the strongest entry that fits it."""
        weights = [self.beginnings.get(word[:n], 0.0) for n in _BEGINNINGS if len(word) >= n]
        weight = max([self.words.get(word, 0.0), *weights])
        if weight > 0:
            return INSULT, weight
        kind = self.symbols.get(word, OTHER)
        return kind, self.threat if kind == THREAT else 0.0

    def evidence(self, text: str | None) -> tuple[float, float, int]:
        """Summed weight of the matched clauses, the strongest clause, and the number of words."""
        tokens = _WORD.findall((text or "").lower())
        if len(self.read) > 500_000:
            self.read = {}
        read, total, strongest, clause, state = self.read, 0.0, 0.0, 0.0, 0
        waiting = 0.0
        for token in tokens:
            known = read.get(token)
            if known is None:
                ends = token[-1] in ".!?;,:\n"
                known = read[token] = (*self.symbol(token.rstrip(".!?;,:\n")), ends)
            symbol, weight, ends = known
            if symbol or state:
                now, later = self.factors[state][symbol]
                if weight:
                    clause, waiting = clause + weight * now, weight * later
                elif now:
                    clause, waiting = clause + waiting, 0.0
                state = self.following[state][symbol]
            if ends:
                if clause:
                    total, strongest, clause = total + clause, max(strongest, clause), 0.0
                state, waiting = 0, 0.0
        return total + clause, max(strongest, clause), len(tokens)


def learn_lexicon(labelled: DataFrame, text: str, label: str, entries: int, least: int = 3) -> dict[str, float]:
    """The strongest words and beginnings (marked ``*``) by log odds of toxic against clean texts."""
    plain = F.regexp_replace(lower_ascii(F.col(text)), r"[^\p{L}\p{N}'\x20\x09-\x0D]", " ")
    words = F.array_distinct(words_of(F.lower(plain)))

    def beginnings(length: int) -> Column:
        return F.transform(F.filter("_w", lambda w: F.length(w) > length), lambda w: F.concat(F.left(w, F.lit(length)), F.lit("*")))

    seen = labelled.select(F.col(label).alias("_toxic"), words.alias("_w")).select(
        "_toxic", F.explode(F.array_distinct(F.concat("_w", *map(beginnings, _BEGINNINGS)))).alias("entry"))
    sizes = labelled.groupBy().agg(F.sum(label).alias("toxic"), F.count(F.lit(1)).alias("rows")).first()
    toxic, clean = (sizes.toxic or 0), sizes.rows - (sizes.toxic or 0)
    if not toxic:
        return {}
    counted = seen.groupBy("entry").agg(F.sum("_toxic").alias("t"), F.count(F.lit(1)).alias("n"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    # Entries must be seen in a few toxic texts and be much likelier there: chance finds stay out.
    strong = counted.where(F.col("t") >= least).withColumn("w", odds).where("w > 2.5").orderBy(
        F.desc(F.col("w") * F.sqrt("t")), "entry").limit(entries)
    return {r.entry: float(r.w) for r in strong.select("entry", "w").collect()}


def curve_inputs(evidence: np.ndarray) -> np.ndarray:
    """Inputs of the curve: evidence, strongest clause and evidence by length, all damped."""
    total, strongest, words = evidence.reshape(-1, 3).T
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.log1p(strongest), np.log1p(100 * total / (words + 20))])


def fit_curve(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - labels) + penalty * weights
        bend = (inputs * (p * (1 - p) + 1e-9)[:, None]).T @ inputs + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def toxicity_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
                    entries: int = 20_000, fit_rows: int = 20_000):
    """Learn from the labelled ones of ``docs``; returns a function from a text column to its score column."""
    known = labels.where(F.col(label).isNotNull()).groupBy(id_col).agg(F.max(label).alias("_toxic"))
    texts = docs.where(F.col(text).isNotNull()).select(id_col, F.col(text).alias("_text"))
    # Labels grow with the texts, so they meet by shuffle at every size and are never broadcast.
    lexicon = learn_lexicon(texts.join(known.hint("merge"), id_col), "_text", "_toxic", entries)
    if not lexicon:
        return lambda column: F.lit(0.0)
    grammar = docs.sparkSession.sparkContext.broadcast(lexicon)

    def weigh(batches: Iterator[pd.Series]) -> Iterator[np.ndarray]:
        machine = Grammar(grammar.value)
        for texts in batches:
            yield np.array([machine.evidence(t) for t in texts], dtype=float).reshape(-1, 3)

    @F.pandas_udf("array<double>")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in weigh(batches):
            yield pd.Series(list(found))

    # The sample is drawn from the ids, so no text is moved to draw it; its size bounds the broadcast.
    drawn = texts.select(id_col).join(known, id_col).dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(fit_rows)
    rows = texts.join(F.broadcast(drawn), id_col).limit(fit_rows).select(evidence("_text").alias("e"), "_toxic").collect()
    curve = fit_curve(curve_inputs(np.array([r.e for r in rows])), np.array([r._toxic for r in rows], dtype=float))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in weigh(batches):
            yield pd.Series(1 / (1 + np.exp(-np.clip(curve_inputs(found) @ curve, -30, 30))))

    return score


def score_documents(docs: DataFrame, labels: DataFrame, learns: Column, id_col: str = "doc_id", text: str = "text",
                    label: str = "toxic") -> DataFrame:
    """Score every document after learning from the labelled ones for which ``learns`` holds.

    Returns ``<id_col>, held_out, score, predicted``.
    """
    score = toxicity_scorer(docs.where(learns), labels, id_col, text, label)
    scored = docs.select(id_col, (~F.coalesce(learns, F.lit(False))).alias("held_out"), score(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
