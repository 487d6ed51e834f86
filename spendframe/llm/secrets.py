"""Find secrets in text: known forms, and strings too random to be words.

Known forms are assignments to names like `password` or `api_key`, cloud access keys and long hex
strings. Beyond them, every long run of key characters is put to a battery of tests:

* a chi-squared test of how evenly it uses the alphabet of its encoding (hex, base32, letters and
  digits, or base64) against what ordinary words of its length give,
* a runs test of how often it changes between small letters, capitals and digits,
* a serial-correlation test that turns down sequences and repetitions such as 0123456789abcdef.

The first two give the chance that an ordinary word looks as random. A short word does so more often
than a long one, and there are many more of them, so the false-discovery rate is held for each class
of lengths by itself, over all strings of the corpus.

Everything is expressed in Spark's own functions, so texts never leave the executors' JVMs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendframe.llm.storage import stored

#: Known forms in order: name, pattern, group whose length counts, least length.
FORMS = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Cheap tests that any text with a known form passes.
HINTS = [r"(?i:passw|secret|token|api_?key)", r"AKIA", r"[0-9a-f]{24}"]
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

#: Encodings by pattern, with their alphabets; the first that fits is taken.
ENCODINGS = [
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
]
WORD_COINCIDENCE = 0.066  #: chance that two letters of ordinary text are equal
WORD_SWITCHES = 0.05  #: share of places where ordinary text changes between letter cases and digits
SERIAL_LIMIT = 2.6  #: standard deviations of serial correlation that a random string may show
FALSE_DISCOVERIES = 0.01
GRID = 4  #: steps of p-values for each power of ten

_TRIED = len(FORMS)  #: form of strings that are put to the tests


def _matches(text: Column, pattern: str, group: int, least: int, form: int, hint: str) -> Column:
    """A pattern's matches in order: the text before each, its size, whether its `group` is long enough, and itself.

    The places of the matches follow from the sizes of all matches and gaps before them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sized = F.zip_with(found, counted, lambda m, g: F.struct(m.alias("token"), (F.length(g) >= least).alias("long_enough")))
    # the last gap has no match after it
    pairs = F.zip_with(F.split(text, pattern, -1), sized, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m")))
    matches = F.transform(
        F.filter(pairs, lambda x: x["m"].isNotNull()),
        lambda x: F.struct(
            F.lit(form).alias("form"), x["gap"].alias("gap"), F.length(x["m"]["token"]).alias("size"),
            x["m"]["long_enough"].alias("long_enough"), F.when(F.lit(form == _TRIED), x["m"]["token"]).alias("token"),
        ),
    )
    none = F.array().cast("array<struct<form:int,gap:int,size:int,long_enough:boolean,token:string>>")
    return F.when(text.rlike(hint), matches).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above z, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def with_chance(strings: DataFrame) -> DataFrame:
    """Add `chance`: that an ordinary word looks as random as `token`; 1 if it is a sequence or repetition.

    Each step is a column of its own, so that it is worked out once for each string.
    """
    token, size = F.col("token"), F.length("token").cast("double")

    def evenness(alphabet: str) -> Column:
        letters = F.array(*map(F.lit, alphabet))
        squares = F.aggregate("times", F.lit(0.0), lambda total, n: total + n * n)
        width = len(alphabet)
        statistic = width * squares / size - size  # chi-squared, against even use
        expected = (size - 1) * (width * WORD_COINCIDENCE - 1) + width - 1
        spread = width * F.sqrt(2 * (size - 1) / size * WORD_COINCIDENCE * (1 - WORD_COINCIDENCE) * (1 + 0.1 * size))
        return F.transform(letters, lambda c: size - F.length(F.replace(token, c, F.lit("")))), (expected - statistic) / spread

    times, even = F.lit(None), F.lit(None).cast("double")
    for pattern, alphabet in reversed(ENCODINGS):
        count, value = evenness(alphabet)
        times = F.when(token.rlike(pattern), count).otherwise(times)
        even = F.when(F.size("times") == len(alphabet), value).otherwise(even)

    kinds = F.translate(
        F.regexp_replace(token, "[+/_-]", ""), "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "a" * 26 + "A" * 26 + "0" * 10
    )
    places = F.greatest(F.length("kinds") - 1, F.lit(1)).cast("double")
    switches = F.length(F.regexp_replace("kinds", r"(.)\1+", "$1")) - 1
    runs = (switches - 0.5 - places * WORD_SWITCHES) / F.sqrt(places * WORD_SWITCHES * (1 - WORD_SWITCHES))

    # sums over the characters' codes give mean, variance and correlation of neighbours in one pass
    names = ("total", "squares", "products", "last")
    start = F.struct(*(F.lit(0.0).alias(name) for name in names))

    def add(sums: Column, x: Column) -> Column:
        return F.struct(
            (sums["total"] + x).alias("total"), (sums["squares"] + x * x).alias("squares"),
            (sums["products"] + sums["last"] * x).alias("products"), x.alias("last"),
        )

    sums = F.aggregate(F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double")), start, add)
    total, squares, products, last = (F.col(f"sums.{name}") for name in names)
    mean = total / size
    variance = squares - size * mean * mean
    covariance = products - mean * (2 * total - F.ascii(F.left(token, F.lit(1))) - last) + (size - 1) * mean * mean
    serial = F.when(F.col("variance") > 1e-6, covariance / F.col("variance") * F.sqrt(size)).otherwise(float("inf"))

    both = F.greatest(_upper_tail(F.col("even")), F.lit(1e-300)) * F.greatest(_upper_tail(F.col("runs")), F.lit(1e-300))
    steps = (
        {"times": times, "kinds": kinds, "sums": sums},
        {"even": even, "runs": runs, "variance": variance},
        {"serial": serial, "both": both},
        {"chance": F.when(F.abs("serial") > SERIAL_LIMIT, 1.0).otherwise(F.col("both") * (1 - F.log("both")))},
    )
    for columns in steps:
        strings = strings.withColumns(columns)
    return strings.drop(*(name for columns in steps[:-1] for name in columns))


def _length_class(size: Column) -> Column:
    return F.least(F.floor(F.log2(size.cast("double")) * 2), F.lit(24)).cast("int")


def discovery_limits(counts: list[tuple[int, int, int]], rate: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each length class, the least p-value step that keeps false discoveries under `rate`.

    `counts` has (length class, step, strings); step s holds p-values up to 10^(-s / GRID).
    """
    limits = {}
    for size in {c for c, _, _ in counts}:
        steps = {s: n for c, s, n in counts if c == size}
        strings, so_far = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            so_far += steps[step]
            if strings * 10 ** (-step / GRID) <= rate * so_far:
                limits[size] = step
    return limits


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets of every row: doc_id, and arrays `known` and `random` of (start, form, end) spans.

    Places count characters (code points) from 0, `end` is the place after the last. `form` is an
    index into FORMS, and len(FORMS) for a random string. Random strings that overlap a known form
    are left out. A null text has no secrets. Repeated rows each get their own, equal, answer.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = [_matches(whole, p, g, n, i, h) for i, ((_, p, g, n), h) in enumerate(zip(FORMS, HINTS))]
    tried = _matches(whole, CANDIDATE, 0, 0, _TRIED, CANDIDATE)
    numbered = docs.select(F.col(doc_id).alias("doc_id"), F.concat(*known, tried).alias("matches"), F.monotonically_increasing_id().alias("row"))
    matches = numbered.select("row", "doc_id", F.posexplode_outer("matches").alias("place", "m")).select("row", "doc_id", "place", "m.*")
    # the strings themselves stay where they are: only their figures travel
    step = F.floor(-GRID * F.log10(F.greatest("chance", F.lit(1e-60)))).cast("int")
    figures = with_chance(matches).select("row", "doc_id", "place", "form", "gap", "size", "long_enough", F.when(F.col("token").isNotNull(), step).alias("step"))
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "form").orderBy("place")).cast("int")
    tested = stored(
        figures.withColumn("end", end).select("row", "doc_id", "form", (F.col("end") - F.col("size")).alias("start"), "end", "long_enough", "step"),
        "secrets",
    )
    strings = tested.where("step is not null").groupBy(_length_class(F.col("end") - F.col("start")).alias("size"), "step").count()
    limits = discovery_limits([tuple(r) for r in strings.collect()], rate)
    limit = F.create_map(*(F.lit(x) for pair in sorted(limits.items()) for x in pair)) if limits else F.create_map().cast("map<int,int>")

    is_known = F.col("long_enough") & (F.col("form") < _TRIED)
    before, after = Window.partitionBy("row").orderBy("start", "form"), Window.partitionBy("row").orderBy(F.desc("start"), F.desc("form"))
    open_end = F.max(F.when(is_known, F.col("end"))).over(before)
    next_start = F.min(F.when(is_known, F.col("start"))).over(after)
    overlaps = F.coalesce(F.col("open_end") > F.col("start"), F.lit(False)) | F.coalesce(F.col("next_start") < F.col("end"), F.lit(False))
    random = (F.col("step") >= F.try_element_at(limit, _length_class(F.col("end") - F.col("start")))) & ~overlaps
    span = F.struct("start", "form", "end")
    return (
        tested.withColumn("open_end", open_end).withColumn("next_start", next_start)
        .groupBy("row", "doc_id")
        .agg(F.array_sort(F.collect_list(F.when(is_known, span))).alias("known"), F.array_sort(F.collect_list(F.when(random, span))).alias("random"))
        .select("doc_id", "known", "random")
    )


def written(spans: Column) -> Column:
    """Spans as `kind:start:end`, comma-joined in order of start, then kind."""
    names = F.array(*(F.lit(name) for name, *_ in FORMS), F.lit(RANDOM))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["form"]), s["start"], s["end"])), ",")
