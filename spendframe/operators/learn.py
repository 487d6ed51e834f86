"""Learning categories from labelled notes with a Naive Bayes model built from aggregates.

Features of a row are the distinct tokens of its normalised note plus the
rule-based guess (``rule=<category>``), so the model learns both the words
users write for a category and how far the rules can be trusted. Training is
three grouped counts; prediction joins a row's features to the counts (only
pairs that occurred in training), adds per-category constants and keeps the
best category of the row's type. Nothing is collected to the driver, and the
only expansion is each row against the built-in categories of its own type.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.context import durable
from spendframe.functions.text import merchant_candidate, normalize_note, tokenize_norm
from spendframe.operators.categorize import built_in_valid, with_guess
from spendframe.vocabulary import EXPENSE_CATEGORIES, EXPENSE_MERCHANTS, INCOME_CATEGORIES, INCOME_MERCHANTS


@dataclass
class CategoryModel:
    """Counts of a Naive Bayes model: per (type, feature, category), per (type, category), per type."""

    feature_counts: DataFrame
    class_stats: DataFrame
    alpha: float


def labelled_rows(ledger: DataFrame) -> DataFrame:
    """Rows usable as examples: a built-in category of the row's type and a non-empty note."""
    return ledger.where(built_in_valid(F.col("type"), F.col("category")) & (F.col("note") != ""))


def with_features(rows: DataFrame) -> DataFrame:
    """Add ``features``: distinct note tokens plus the rule-based guess.

    Notes repeat, so each distinct note and type is taken apart once and its rows take the answer.
    """
    notes = rows.select("type", "note").distinct()
    staged = (with_guess(notes, out="_rule")
              .withColumn("_tokens", F.array_distinct(tokenize_norm(normalize_note(F.col("note"))))))
    rule = F.array(F.concat(F.lit("rule="), F.col("_rule.category")))
    featured = durable(rows.sparkSession, staged.select(
        F.col("type").alias("_type"), F.col("note").alias("_note"), F.concat(F.col("_tokens"), rule).alias("features")))
    same = F.col("type").eqNullSafe(F.col("_type")) & F.col("note").eqNullSafe(F.col("_note"))
    return rows.join(featured, same).drop("_type", "_note")


def train(examples: DataFrame, alpha: float = 0.5) -> CategoryModel:
    """Count features per category from examples with columns type, category, features."""
    # explode_outer: features are never empty, and a plain explode would make the optimizer
    # re-evaluate the feature expression in an inferred non-empty filter
    exploded = examples.select("type", "category", F.explode_outer("features").alias("feature"))
    feature_counts = exploded.groupBy("type", "feature", "category").agg(F.count(F.lit(1)).alias("n"))
    vocab = exploded.select("type", "feature").distinct().groupBy("type").agg(F.count(F.lit(1)).alias("vocab"))
    per_class = examples.groupBy("type", "category").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.size("features")).alias("words"))
    per_type = examples.groupBy("type").agg(F.count(F.lit(1)).alias("type_docs"))
    class_stats = per_class.join(per_type, "type").join(vocab, "type")
    return CategoryModel(feature_counts, class_stats, alpha)


def predict(model: CategoryModel, rows: DataFrame) -> DataFrame:
    """Most likely built-in category for each row (id, type, features); ties to the smaller name.

    Notes repeat, so each distinct set of features is scored once and its rows take the answer.
    """
    asked, rows = rows, rows.groupBy("type", "features").agg(F.min("id").alias("id"))
    a = model.alpha
    log_a = math.log(a)
    n_classes = len(EXPENSE_CATEGORIES) + len(INCOME_CATEGORIES)
    built_in = (F.when(F.col("type") == "income", F.array(*[F.lit(c) for c in INCOME_CATEGORIES]))
                .otherwise(F.array(*[F.lit(c) for c in EXPENSE_CATEGORIES])))
    candidates = rows.select("id", "type", F.size("features").alias("n_feat"),
                             F.explode(built_in).alias("category"))
    stats = model.class_stats
    log_denominator = F.log(F.col("words") + F.lit(a) * F.col("vocab"))
    base = (candidates.join(stats, ["type", "category"], "left")
            .select("id", "type", "category",
                    (F.log((F.coalesce("docs", F.lit(0)) + F.lit(a))
                           / (F.coalesce("type_docs", F.lit(0)) + F.lit(a * n_classes)))
                     + F.col("n_feat") * (F.lit(log_a) - F.coalesce(log_denominator, F.lit(0.0))))
                    .alias("base")))
    seen = (rows.select("id", "type", F.explode_outer("features").alias("feature"))
            .join(model.feature_counts, ["type", "feature"])
            .groupBy("id", "category")
            .agg(F.sum(F.log(F.col("n") + F.lit(a)) - F.lit(log_a)).alias("evidence")))
    scored = (base.join(seen, ["id", "category"], "left")
              .withColumn("score", F.col("base") + F.coalesce("evidence", F.lit(0.0))))
    best = scored.groupBy("id").agg(F.min(F.struct((-F.col("score")).alias("neg"), "category")).alias("best"))
    answers = rows.join(best, "id").select("type", "features", "best.category")
    return asked.select("id", "type", "features").join(answers, ["type", "features"]).select("id", "category")


def train_and_predict_held_out(ledger: DataFrame, held_out_modulus: int = 10) -> DataFrame:
    """Train on labelled rows whose id is not a multiple of the modulus; predict the others."""
    # the features (rule guess included) are computed once and used for training and prediction
    examples = durable(ledger.sparkSession, with_features(labelled_rows(ledger).select("id", "type", "category", "note")))
    is_held_out = F.col("id") % held_out_modulus == 0
    model = train(examples.where(~is_held_out))
    return predict(model, examples.where(is_held_out))


def mine_merchant_rules(ledger: DataFrame, min_users: int = 5, min_share: float = 0.8) -> DataFrame:
    """New merchant rules that most users would agree with: type, merchant, category, users, share.

    Each user votes once per type and merchant, for the category most of their rows with it have (the first by
    name on a tie). A rule needs ``min_users`` votes of which ``min_share`` agree. Merchants that have a rule
    already are left out. Rows are counted by note first, so a note is taken apart once per user and category.
    """
    notes = (ledger.where(built_in_valid(F.col("type"), F.col("category")) & (F.col("note") != ""))
             .groupBy("user_id", "type", "category", "note").agg(F.count(F.lit(1)).alias("n")))
    norm = F.col("norm")
    named = notes.withColumn("norm", normalize_note(F.col("note"))).withColumn(
        "merchant", merchant_candidate(norm, tokenize_norm(norm), F.col("type")))
    # stored, so that the filters below are not pushed into the reading of notes
    by_category = durable(ledger.sparkSession, named.groupBy("user_id", "type", "merchant", "category").agg(F.sum("n").alias("n")))
    votes = by_category.groupBy("user_id", "type", "merchant").agg(
        F.min(F.struct((-F.col("n")).alias("fewest"), "category"))["category"].alias("category"))
    agreed = votes.groupBy("type", "merchant", "category").agg(F.count(F.lit(1)).alias("agree"))
    rules = agreed.groupBy("type", "merchant").agg(
        F.sum("agree").alias("users"), F.max(F.struct("agree", "category")).alias("best"))
    known = F.when(F.col("type") == "income", F.col("merchant").isin(list(INCOME_MERCHANTS))).otherwise(
        F.col("merchant").isin(list(EXPENSE_MERCHANTS)))
    share = F.col("best.agree") / F.col("users")
    return (rules.where((F.col("users") >= min_users) & (share >= min_share) & (F.col("merchant") != "") & ~known)
            .select("type", "merchant", F.col("best.category").alias("category"), "users", share.alias("share")))
