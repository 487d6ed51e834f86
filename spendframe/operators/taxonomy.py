"""Category choices, colours, translations and user edits to the category list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendframe.functions.text import strip
from spendframe.vocabulary import (
    CATEGORY_COLORS,
    CATEGORY_TRANSLATIONS,
    EXPENSE_CATEGORIES,
    INCOME_CATEGORIES,
)

TYPES = ["expense", "income"]


def _built_in_rows() -> F.Column:
    """Built-in categories as ``array<struct<type, pos, name>>`` in display order."""
    return F.array(*[
        F.struct(F.lit(t).alias("type"), F.lit(pos).alias("pos"), F.lit(name).alias("name"))
        for t, names in (("expense", EXPENSE_CATEGORIES), ("income", INCOME_CATEGORIES))
        for pos, name in enumerate(names, start=1)
    ])


def category_options(users: DataFrame, custom_categories: DataFrame) -> DataFrame:
    """Ordered choices per user and type: built-ins first, then the user's own by creation time.

    A name whose lower-cased form equals an earlier choice's is dropped, so the
    first spelling wins. The windows are per user and type, over at most the
    19 built-ins plus the user's own names.
    """
    ids = users.select(F.col("id").alias("user_id"))
    built_in = ids.select("user_id", F.inline(_built_in_rows())).select(
        "user_id", "type", "name", F.lit(False).alias("custom"),
        F.struct(F.lit(0).alias("g"), F.col("pos").alias("pos"),
                 F.lit(None).cast("timestamp").alias("ts"), F.col("name").alias("n")).alias("ord"))
    own = (custom_categories.where(F.col("type").isin(TYPES))
           .join(ids, "user_id", "left_semi")
           .select("user_id", "type", "name", F.lit(True).alias("custom"),
                   F.struct(F.lit(1).alias("g"), F.lit(None).cast("int").alias("pos"),
                            F.col("created_at").alias("ts"), F.col("name").alias("n")).alias("ord")))
    candidates = built_in.unionByName(own)
    first_spelling = Window.partitionBy("user_id", "type", F.lower("name")).orderBy("ord")
    kept = candidates.withColumn("k", F.row_number().over(first_spelling)).where(F.col("k") == 1)
    order = Window.partitionBy("user_id", "type").orderBy("ord")
    return kept.select("user_id", "type", F.row_number().over(order).cast("int").alias("position"),
                       "name", "custom")


def all_categories(options: DataFrame) -> DataFrame:
    """Distinct names over both types per user (exact text), expense names first."""
    ranked = options.withColumn("ord", F.struct(F.when(F.col("type") == "expense", 0).otherwise(1).alias("t"),
                                                F.col("position").alias("p")))
    first = Window.partitionBy("user_id", "name").orderBy("ord")
    kept = ranked.withColumn("k", F.row_number().over(first)).where(F.col("k") == 1)
    order = Window.partitionBy("user_id").orderBy("ord")
    return kept.select("user_id", F.row_number().over(order).cast("int").alias("position"), "name")


def category_attributes(options: DataFrame, colors: DataFrame) -> DataFrame:
    """Each option's colour: the user's override, else the built-in default, else that of Other."""
    overrides = colors.dropDuplicates(["user_id", "type", "name"]).select(
        "user_id", "type", "name", F.col("color").alias("own"))
    defaults = F.create_map(*[x for k, v in CATEGORY_COLORS.items() for x in (F.lit(k), F.lit(v))])
    default = F.coalesce(F.element_at(defaults, F.col("name")), F.lit(CATEGORY_COLORS["Other"]))
    return (options.join(overrides, ["user_id", "type", "name"], "left")
            .select("user_id", "type", "name",
                    F.coalesce(F.col("own"), default).alias("color"),
                    F.col("own").isNotNull().alias("overridden")))


def apply_color_changes(colors: DataFrame, changes: DataFrame, templates: DataFrame,
                        options: DataFrame) -> DataFrame:
    """Category colours after users' choices, resets and palette templates.

    The latest change of a user's type and name decides, and a stored colour is older than any
    change. A template colours only those of its names that the user can choose. Changes lacking a
    value that they need do nothing. One row per user, type and name that has a colour of its own.

    Options are a score of rows per user. Spark takes them for as small as the users' table and would send
    them all to every task, so the join is told to sort them instead.
    """
    key = ["user_id", "type", "name"]
    named = changes.where(F.col("type").isNotNull() & F.col("name").isNotNull())
    chosen = named.where((F.col("kind") == "color_set") & F.col("color").isNotNull()).select(
        *key, "change_id", "color", F.lit(True).alias("colored"))
    reset = named.where(F.col("kind") == "color_reset").select(
        *key, "change_id", F.lit(None).cast("string").alias("color"), F.lit(False).alias("colored"))
    palettes = (changes.where(F.col("kind") == "color_template").select("user_id", "change_id", "template")
                .join(templates.where(F.col("color").isNotNull()), "template")
                .join(options.select(*key).hint("merge"), key, "left_semi")
                .select(*key, "change_id", "color", F.lit(True).alias("colored")))
    stored = colors.select(*key, F.lit(None).cast("bigint").alias("change_id"), "color", F.lit(True).alias("colored"))
    log = stored.unionByName(chosen).unionByName(reset).unionByName(palettes)
    latest = log.groupBy(*key).agg(F.max(F.struct("change_id", "color", "colored")).alias("latest"))
    return latest.where("latest.colored").select(*key, F.col("latest.color").alias("color"))


def localize_labels(categories: DataFrame) -> DataFrame:
    """English, Ukrainian and German labels of each distinct category; unknown names pass through."""
    labels = {lang: F.create_map(*[x for k, v in CATEGORY_TRANSLATIONS.items() for x in (F.lit(k), F.lit(v[lang]))])
              for lang in ("uk", "de")}
    name = F.col("category")
    per_lang = F.array(
        F.struct(F.lit("en").alias("lang"), name.alias("label")),
        *[F.struct(F.lit(lang).alias("lang"), F.coalesce(F.element_at(m, name), name).alias("label"))
          for lang, m in labels.items()],
    )
    return categories.select("category").distinct().select("category", F.inline(per_lang))


# ---------------------------------------------------------------------------
# Applying additions and deletions of custom categories
# ---------------------------------------------------------------------------

_NAMES = "array<struct<name:string,created_at:timestamp>>"
_STATUSES = "array<struct<change_id:bigint,name:string,status:string>>"


def _replay(names: Column, edits: Column) -> Column:
    """Apply additions and deletions of one (case-folded) name in order: struct of ``names``, ``statuses``.

    An addition is a duplicate while any name is present, else it is added; a
    deletion removes the names equal to it exactly.
    """
    none = F.array().cast(_STATUSES)

    def step(done: Column, edit: Column) -> Column:
        free = F.size(done["names"]) == 0
        after = (F.when(~edit["added"], F.filter(done["names"], lambda n: n["name"] != edit["name"]))
                 .when(free, F.array(F.struct(edit["name"].alias("name"), edit["changed_at"].alias("created_at"))))
                 .otherwise(done["names"]))
        status = F.array(F.struct(edit["change_id"].alias("change_id"), edit["name"].alias("name"),
                                  F.when(free, "ok").otherwise("duplicate").alias("status")))
        return F.struct(after.cast(_NAMES).alias("names"),
                        F.concat(done["statuses"], F.when(edit["added"], status.cast(_STATUSES)).otherwise(none))
                        .alias("statuses"))

    start = F.struct(F.coalesce(names, F.array().cast(_NAMES)).cast(_NAMES).alias("names"), none.alias("statuses"))
    return F.aggregate(edits, start, step)


def apply_custom_category_changes(custom_categories: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply additions and deletions in change order; return (statuses, new custom_categories).

    Blank additions and additions of a built-in name are decided per row. The
    rest only interact with changes of the same user, type and case-folded
    trimmed name, so each such group is replayed on its own (a user's edits
    of one name are few); names without changes pass through untouched.
    """
    c = changes.where(F.col("kind").isin("category_add", "category_delete"))
    trimmed = strip(F.col("name"))
    c = c.select("change_id", "user_id", "type", "changed_at",
                 F.when(F.col("kind") == "category_add", "add").otherwise("delete").alias("op"),
                 trimmed.alias("name"))
    built_in_lower = (F.when(F.col("type") == "income",
                             F.array(*[F.lit(n.lower()) for n in INCOME_CATEGORIES]))
                      .otherwise(F.array(*[F.lit(n.lower()) for n in EXPENSE_CATEGORIES])))
    adds = c.where(F.col("op") == "add")
    fixed_status = (F.when(F.col("name").isNull() | (F.col("name") == ""), "empty")
                    .when(F.array_contains(built_in_lower, F.lower("name")), "duplicate_default"))
    adds = adds.withColumn("fixed", fixed_status)
    decided = adds.where(F.col("fixed").isNotNull()).select(
        "change_id", "user_id", "type", "name", F.col("fixed").alias("status"))

    live = (adds.where(F.col("fixed").isNull()).drop("fixed")
            .unionByName(c.where((F.col("op") == "delete") & F.col("name").isNotNull() & (F.col("name") != "")))
            .withColumn("key", F.lower("name")))
    stored = custom_categories.withColumn("key", F.lower(strip(F.col("name"))))
    touched = live.select("user_id", "type", "key").distinct()
    untouched = stored.join(touched, ["user_id", "type", "key"], "left_anti").drop("key")

    key = ["user_id", "type", "key"]
    names = (stored.join(touched, key, "left_semi").groupBy(*key)
             .agg(F.collect_list(F.struct("name", "created_at")).alias("names")))
    edits = live.groupBy(*key).agg(F.array_sort(F.collect_list(
        F.struct("change_id", (F.col("op") == "add").alias("added"), "name", "changed_at"))).alias("edits"))
    replayed = edits.join(names, key, "left").select("user_id", "type", _replay(F.col("names"), F.col("edits")).alias("r"))
    statuses = decided.unionByName(replayed.select("user_id", "type", F.inline("r.statuses")).select(
        "change_id", "user_id", "type", "name", "status"))
    snapshot = untouched.select("user_id", "type", "name", "created_at").unionByName(
        replayed.select("user_id", "type", F.inline("r.names")))
    return statuses, snapshot
