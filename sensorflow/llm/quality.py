"""Quality rules whose cutoffs are chosen so that good documents are rarely rejected.

Each rule rejects documents whose measure lies above a cutoff. Labelled documents choose the
cutoffs: per stratum (by default a language) and rule, cutoffs are tried from the laxest to the
strictest, and the last one is kept for which an exact binomial test still shows that at most
the allowed share of good documents lies above it. The tests of one rule stop at the first
failure, so together they err no more often than one test; the error allowed is divided by the
number of rules and strata, which holds the promise for all of them at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.batches import map_texts, stored
from sensorflow.llm.words import UNSPACED, covered, pair_names, repeated, window_names, word_names, words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Share of good documents that all rules together may reject, and the chance that this fails anywhere.
MAX_FALSE_REJECTION = 0.01
MAX_ERROR = 0.05

#: Measures are compared in steps of this width.
STEPS = 200

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WORD_CHARACTER = UNSPACED.copy()
_WORD_CHARACTER[0x80:0xC0] = False  # later bytes of a character

#: Rule name and the share from 0 to 1 that it limits.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def _measure(texts: pa.Array) -> list[pa.Array]:
    words = words_of(texts)
    count = np.diff(words.first)
    text = words.text_of_word()
    names = pair_names(window_names(word_names(words), 3), text[: max(0, len(text) - 2)].astype(np.uint64))
    same = text[2:] == text[:-2]
    twice = np.zeros(len(names), bool)
    twice[same] = repeated(names[same])
    repeats = np.bincount(text[covered(twice, 3, len(text))], minlength=len(texts))
    total = lambda marked: np.add.reduceat(marked[words.data], words.offset[:-1], dtype=np.int64)
    lines = [[x for x in (t or b"").split(b"\n") if x.strip()] for t in texts.cast(pa.large_binary()).to_pylist()]
    return [pa.array(x, pa.int64()) for x in (
        count, total(_WORD_CHARACTER), total(_SYMBOL), [len(x) for x in lines],
        [len(x) - len({*x}) for x in lines], repeats)]


def text_measures(docs: DataFrame, text: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Measure each text. Returns `row` (a struct of the named columns, default all) and MEASURES.

    Words end at ASCII white space. n_lines counts lines with a word, n_dup_lines those equal to
    an earlier line, n_repeat_words the words in three-word windows that occur twice or more in the
    text. A null text has no words.
    """
    return map_texts(docs, text, columns, MEASURES, _measure)


def _step(rule: str) -> F.Column:
    return F.ceil(F.expr(RULES[rule]) * STEPS).cast("int")


def at_most(rejected: int, total: int, share: float) -> float:
    """Exact chance of so few rejections among `total` documents if the true share were `share`."""
    if rejected >= total:
        return 1.0
    k = np.arange(1, rejected + 1, dtype=float)
    ratio = np.log((total - k + 1) / k) + math.log(share / (1 - share))
    return float(np.exp(total * math.log1p(-share) + np.concatenate([[0.0], np.cumsum(ratio)])).sum())


def choose_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang",
                   max_false_rejection: float = MAX_FALSE_REJECTION, max_error: float = MAX_ERROR) -> DataFrame:
    """Cutoffs from labelled documents: (stratum, rule, cutoff), for each stratum with labelled good documents.

    measured: text_measures with doc_id and the stratum in `row`. labels: doc_id and quality (1 is good;
    rows with nulls and repeated rows are ignored). cutoff is in steps of 1 / STEPS; a document above it
    is rejected. A stratum with too few labels to show anything gets no rejecting cutoff.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _step(r).alias("step")) for r in RULES]))
    counts = stored(
        measured.select(F.col("row.doc_id").alias("id"), F.col(f"row.{stratum}").alias("stratum"), rules.alias("r"))
        .join(good, F.col("id") == F.col("good_id")).groupBy("stratum", "r.rule", "r.step").count(), "quality-counts")
    tests = max(1, counts.select("stratum", "rule").distinct().count())
    share, error = max_false_rejection / len(RULES), max_error / tests

    def strictest(key: tuple, steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.sort_values("step", ascending=False)
        total, above, cutoff = int(steps["count"].sum()), 0, STEPS
        for step, count in zip(steps["step"], steps["count"], strict=True):
            if at_most(above, total, share) > error:
                break
            cutoff, above = step, above + count
        return pd.DataFrame({"stratum": [key[0]], "rule": [key[1]], "cutoff": [cutoff]})

    return counts.groupBy("stratum", "rule").applyInPandas(strictest, "stratum string, rule string, cutoff int")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add base_failed and kept to measured documents.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEAT_PERCENT of them repeated. kept: the
    base holds and no measure is above its stratum's cutoff; a stratum without cutoffs keeps all.
    """
    wide = stored(cutoffs.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff")), "quality-cutoffs")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    strict = F.lit(False)
    for rule in RULES:
        strict |= _step(rule) > F.coalesce(wide[rule], F.lit(STEPS * 100))
    return (measured.join(wide, F.col(f"row.{stratum}").eqNullSafe(wide["stratum"]), "left")
            .select(*measured.columns, failed.alias("base_failed"), (~failed & ~strict).alias("kept")))
