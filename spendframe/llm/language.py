"""Language identification by compression.

Each language is represented by a zstandard dictionary made of raw text in that language. A text
is encoded with every dictionary, and the language whose dictionary gives the fewest bytes wins:
a dictionary full of the right words and endings leaves less to encode. When the two best
languages need nearly the same number of bytes the guess is marked as not accepted.

The dictionaries are fitted on a bounded sample of labelled texts (`texts_per_language` slices of
`slice_chars` characters for each language), so they stay small enough to ship to every task.
Prediction encodes whole texts, in blocks, and sees nothing but the text. Blocks are short, so that each
leans on the dictionary rather than on what came before it in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 300
SLICE_CHARS = 800
BLOCK_CHARS = 1024
LEVEL = 3
#: Guesses whose best two languages differ by a smaller share of the bytes are not accepted.
MIN_MARGIN = 0.002

#: Each block starts with this many bytes of the dictionary itself. They cost every language the
#: same, and keep zstandard from storing a short block as it is, which would tie all languages.
LEAD_BYTES = 64

_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")  # digits, fractions and the like are in no language
_LETTER = regex.compile(r"\p{L}")


def _letters(text: str | None) -> str:
    """Lower-case words of letters only: what tells languages apart."""
    return _NOT_LETTERS.sub(" ", text or "").strip().lower()


def learn_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: str = "doc_id",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    slice_chars: int = SLICE_CHARS,
) -> dict[str, bytes]:
    """Raw dictionary content for each language in `labelled`.

    Rows without a language or text are left out. The sample is the rows with the smallest hash
    of `order`, so a rerun draws the same texts; each gives one slice from a hashed position.
    """
    drawn = F.xxhash64(F.col(order))
    room = F.greatest(F.length(F.col(text)) - slice_chars, F.lit(0)) + 1
    sample = (
        labelled.where(F.col(lang).isNotNull() & (F.length(F.trim(F.col(text))) > 0))
        .select(
            F.col(lang).alias("lang"),
            drawn.alias("drawn"),
            F.substring(F.col(text), (F.pmod(drawn, room) + 1).cast("int"), F.lit(slice_chars)).alias("piece"),
        )
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "piece")))
        .where(F.col("place") <= texts_per_language)
    )
    pieces: dict[str, list[tuple[int, str]]] = {}
    for row in sample.collect():
        pieces.setdefault(row.lang, []).append((row.place, _letters(row.piece)))
    return {k: "\n".join(p for _, p in sorted(v)).encode() for k, v in sorted(pieces.items())}


class Classifier:
    """Encodes texts with every language's dictionary. Made once in each Python worker's batch."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.encoders = {}
        for lang, content in dictionaries.items():
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            encoder = zstandard.ZstdCompressor(dict_data=words, write_content_size=False)
            middle = len(content) // 2
            self.encoders[lang] = (encoder, content[middle : middle + LEAD_BYTES])

    def guess(self, text: str | None) -> tuple[str, float, float]:
        """(language, score, margin); (UNKNOWN, 0, 0) for a text without letters."""
        letters = _letters(text)
        if not self.encoders or not _LETTER.search(letters):
            return UNKNOWN, 0.0, 0.0
        blocks = [letters[i : i + BLOCK_CHARS].encode() for i in range(0, len(letters), BLOCK_CHARS)]
        sizes = sorted((sum(len(e.compress(lead + b)) for b in blocks), lang) for lang, (e, lead) in self.encoders.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0, 1.0
        (best, lang), (second, _) = sizes[:2]
        margin = 1 - best / second
        return lang, min(1.0, 0.5 + 5 * margin), margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add `lang_pred`, `lang_score` (0 to 1), `lang_margin` and `lang_accepted` to every row.

    Null texts and texts without a letter get `und`, score 0 and are not accepted. Repeated rows
    each get their own, equal, answer. Columns of the same names are replaced.
    """

    @F.pandas_udf("lang_pred string, lang_score double, lang_margin double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame(map(classifier.guess, texts), columns=["lang_pred", "lang_score", "lang_margin"])

    found = docs.withColumn("lang_guess", guess(F.col(text)))
    return found.withColumns({
        "lang_pred": F.col("lang_guess.lang_pred"),
        "lang_score": F.col("lang_guess.lang_score"),
        "lang_margin": F.col("lang_guess.lang_margin"),
        "lang_accepted": (F.col("lang_guess.lang_pred") != UNKNOWN) & (F.col("lang_guess.lang_margin") >= min_margin),
    }).drop("lang_guess")
