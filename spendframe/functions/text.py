"""Text expressions over notes and messages, written in built-in Spark functions.

All patterns use Java's ``(?U)`` flag so that word characters, digits and word
boundaries follow Unicode and Cyrillic or German text is handled like Latin.
Everything here stays inside the JVM and whole-stage code generation; no row
leaves for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendframe.vocabulary import EXPENSE_MERCHANTS, INCOME_MERCHANTS, STOPWORDS

# Dates written as yyyy-mm-dd, on word boundaries.
ISO_DATE = r"(?U)\b\d{4}-\d{2}-\d{2}\b"
# Short day-month(-year) dates such as 17.03, 1/2/26 or 17-03-2026.
SHORT_DATE = r"(?U)\b(\d{1,2})[./-](\d{1,2})(?:[./-](\d{2,4}))?\b"
# Currency codes and symbols as whole words.
CURRENCY_WORD = r"(?iU)\b(?:eur|usd|uah|€|\$|₴)\b"
# Digit runs with an optional decimal part, not touching other digits.
NUMBER = r"(?U)(?<!\d)\d+[.,]?\d{0,2}(?!\d)"
# Everything but word characters, white space, '&', '+' and '-'.
NOT_NOTE_CHAR = r"(?U)[^\w\s&+-]"
SPACES = r"(?U)\s+"
EDGE_SPACES = r"(?U)^\s+|\s+$"


def strip(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(text, EDGE_SPACES, "")


def normalize_note(note: Column) -> Column:
    """Lower-cased note without dates, currency words, numbers or punctuation.

    Applying it twice gives the same text as applying it once.
    """
    text = F.lower(strip(F.coalesce(note, F.lit(""))))
    text = F.translate(text, "’`", "''")
    text = F.regexp_replace(text, ISO_DATE, " ")
    text = F.regexp_replace(text, SHORT_DATE, " ")
    text = F.regexp_replace(text, CURRENCY_WORD, " ")
    text = F.regexp_replace(text, NUMBER, " ")
    text = F.regexp_replace(text, NOT_NOTE_CHAR, " ")
    return F.trim(F.regexp_replace(text, SPACES, " "))


def stopword_array() -> Column:
    return F.array(*[F.lit(w) for w in STOPWORDS])


def tokenize_norm(norm: Column) -> Column:
    """Tokens of a normalised note: split on spaces, without empties or stopwords.

    Order and repeats are kept (``array_except`` would drop repeats).
    """
    stop = stopword_array()
    return F.filter(F.split(norm, " "), lambda t: (t != "") & ~F.array_contains(stop, t))


def merchant_rules(tx_type: str) -> Column:
    """Known merchants of one type as ``array<struct<key, category, pos>>`` in rule order."""
    rules = INCOME_MERCHANTS if tx_type == "income" else EXPENSE_MERCHANTS
    return F.array(*[
        F.struct(F.lit(key).alias("key"), F.lit(cat).alias("category"), F.lit(pos).alias("pos"))
        for pos, (key, cat) in enumerate(rules.items(), start=1)
    ])


def rules_for(type_col: Column) -> Column:
    """The merchant rules matching a row's type (anything but income uses expense rules)."""
    return F.when(type_col == "income", merchant_rules("income")).otherwise(merchant_rules("expense"))


def matched_merchants(norm: Column, type_col: Column) -> Column:
    """Rules whose key the normalised note contains as a substring, in rule order."""
    return F.filter(rules_for(type_col), lambda r: F.instr(norm, r["key"]) > 0)


def merchant_candidate(norm: Column, tokens: Column, type_col: Column, matched: Column | None = None) -> Column:
    """The longest known merchant in the note (earlier rule on a tie), else the first two tokens.

    ``matched`` may pass the already computed ``matched_merchants`` of the note.
    """
    if matched is None:
        matched = matched_merchants(norm, type_col)
    ranked = F.transform(
        matched,
        lambda r: F.struct((-F.length(r["key"])).alias("neg_len"), r["pos"].alias("pos"), r["key"].alias("key")),
    )
    best = F.array_min(ranked)["key"]
    return F.coalesce(best, F.array_join(F.slice(tokens, 1, 2), " "))


CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def title_case(text: Column) -> Column:
    """Upper-case a cased letter after an uncased character or at the start, lower-case the rest.

    ``initcap`` only starts words after spaces, so the text is cut into runs of
    cased and uncased characters and each run is capitalised on its own:
    ``h&m jacket`` becomes ``H&M Jacket`` and ``7up`` becomes ``7Up``.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[{CASED}]+|[^{CASED}]+"), 0)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def display_merchant(note: Column, category: Column) -> Column:
    """First two words of the note, title-cased; the category when the note has none.

    Words are runs of Unicode word characters, '&' and '-'; anything else separates them.
    """
    text = strip(F.coalesce(note, F.lit("")))
    words = F.regexp_extract_all(text, F.lit(r"(?U)[\w&-]+"), 0)
    first_two = F.array_join(F.slice(words, 1, 2), " ")
    return F.when(F.size(words) == 0, category).otherwise(title_case(first_two))


def money_text(amount: Column, currency: Column | str = "EUR") -> Column:
    """Amount with two decimals, thousands grouped by spaces, then the currency: ``1 234.50 EUR``."""
    cur = F.lit(currency) if isinstance(currency, str) else currency
    return F.concat_ws(" ", F.regexp_replace(F.format_number(amount, 2), ",", " "), cur)


def short_decimal_text(amount: Column) -> Column:
    """A two-place decimal written with as few decimals as possible but at least one: 12.5, 100.0."""
    return F.regexp_replace(amount.cast("decimal(18,2)").cast("string"), "0$", "")
