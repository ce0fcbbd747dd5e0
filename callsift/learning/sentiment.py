"""Train a sentiment model on rated calls using ridge regression with feature selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.arrays import let
from callsift.functions.scores import SCORE_PLACES
from callsift.functions.text import tokens
from callsift.learning.terms import CATCH_ALL_TERM
from callsift.operators.analyzer import Analyzer
from callsift.operators.joins import join_skewed
from callsift.operators.lookup import Lookup
from callsift.operators.sentiment import is_negated
from callsift.sources.scratch import ScratchSteps, materialize

# The solver stops once the residual norm falls to this fraction of its initial value.
TOLERANCE = 0.02

# L2 penalty: weights shrink as if each term also occurred in this many calls with the mean rating.
PRIOR_CALLS = 5

# A term is selected if its calls' mean rating is at least this many standard errors from the global mean.
MIN_EVIDENCE = 2.0


def mood_terms(words: Column) -> Column:
    """Return a text's distinct words, prefixing negated ones with "not" to form separate terms."""

    def mark_negation(word: Column, i: Column) -> Column:
        return F.when(is_negated(words, i), F.concat(F.lit("not "), word)).otherwise(
            word
        )

    return F.array_distinct(F.transform(words, mark_negation))


def fit_scorer(calls: DataFrame) -> DataFrame:
    """Learn ``(term, weight)`` from ``translated_transcript`` and ``reviewed_sentiment``.

    The row of the empty term is the intercept. Terms and weights stay in tables throughout, so
    every term with enough evidence takes part, however many there are.
    """
    terms = let(tokens("translated_transcript"), mood_terms)
    examples = calls.select(
        terms.alias("terms"), F.col("reviewed_sentiment").alias("label")
    )
    examples = materialize(
        examples.withColumn("call", F.monotonically_increasing_id()), "examples"
    )
    mean, stddev = examples.agg(F.avg("label"), F.stddev_pop("label")).first()
    if not stddev:
        intercept_only = calls.sparkSession.range(1).select(
            F.lit(CATCH_ALL_TERM), F.lit(mean or 0.0)
        )
        return intercept_only.toDF("term", "weight")

    call_terms = examples.select(
        "call",
        (F.col("label") - mean).alias("excess"),
        F.explode(F.array_append("terms", CATCH_ALL_TERM)).alias("term"),
    )
    is_intercept = F.col("term") == CATCH_ALL_TERM
    penalty = F.when(is_intercept, 0).otherwise(PRIOR_CALLS)
    term_stats = call_terms.groupBy("term").agg(
        penalty.alias("penalty"),
        (F.count("*") + penalty).alias("diagonal"),
        F.sum("excess").alias("residual"),
    )
    z_score = F.round(F.abs("residual") / (stddev * F.sqrt("diagonal")), 6)
    terms = materialize(
        term_stats.filter(is_intercept | (z_score >= MIN_EVIDENCE)), "terms"
    )
    design_matrix = join_skewed(
        call_terms.drop("excess"), terms.select("term"), ["term"], ["call"]
    )
    weight = F.col("weight") + F.when(is_intercept, mean).otherwise(0)
    return _solve_ridge(materialize(design_matrix, "mentions"), terms).select(
        "term", weight.alias("weight")
    )


class LearnedScorer(Analyzer):
    """Adds ``sentiment`` using a model from :func:`fit_scorer`. Compatible with ``Enricher``."""

    def __init__(self, model: DataFrame):
        self._lookup = Lookup.of(model.select("term", "weight").toDF("key", "value"))

    def bind(self, df: DataFrame, words: Column) -> DataFrame:
        return self._lookup.bind(
            df, F.array_append(let(words, mood_terms), CATCH_ALL_TERM)
        )

    def verdict(self, words: Column) -> Column:
        terms = F.array_append(mood_terms(words), CATCH_ALL_TERM)
        weights = F.array_compact(F.transform(terms, self._lookup.get))
        score = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        clipped_score = let(score, "score -> if(abs(score) > 1, signum(score), score)")
        return F.struct(F.round(clipped_score, SCORE_PLACES).alias("sentiment"))


def _solve_ridge(design_matrix: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the ridge ``weight`` to ``terms`` using Jacobi-preconditioned conjugate gradient."""
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    scaled_residual = residual / F.col("diagonal")
    terms = terms.withColumns({"weight": F.lit(0.0), "direction": scaled_residual})
    error = initial_error = terms.agg(F.sum(residual * scaled_residual)).first()[0]
    scratch = ScratchSteps(terms.sparkSession)
    while error > TOLERANCE**2 * initial_error:
        call_products = join_skewed(
            design_matrix, terms.select("term", "direction"), ["term"], ["call"]
        )
        call_products = call_products.withColumn(
            "move", F.sum(direction).over(Window.partitionBy("call"))
        )
        term_products = terms.join(
            call_products.groupBy("term").agg(F.sum("move").alias("move")), "term"
        )
        term_products = term_products.withColumn(
            "image", F.col("move") + F.col("penalty") * direction
        )
        with scratch.step():
            terms = materialize(term_products.drop("move"), "terms")
        step_size = error / terms.agg(F.sum(direction * matvec)).first()[0]
        terms = terms.withColumns(
            {
                "weight": F.col("weight") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        error, previous_error = (
            terms.agg(F.sum(residual * scaled_residual)).first()[0],
            error,
        )
        terms = terms.withColumn(
            "direction", scaled_residual + error / previous_error * direction
        )
    return terms
