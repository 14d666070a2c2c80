"""Quality rules that compare what a text is made of with what its language is made of.

A text becomes two histograms: shares of character classes, and shares of each language's most common
words. The Jensen-Shannon distance to the nearest language reference tells prose from tables, symbol
noise and shouting. Texts too short to have a steady histogram are judged by the plain rules alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SMALL_LETTERS_AND_SPACES = r"[a-z\x20\x09-\x0D\p{Ll}]+"

#: Everything but the characters of a class. White space is a class too; all else counts as letters.
OUTSIDE = {"upper": r"[^\p{Lu}]+", "digit": r"[^\p{Nd}]+", "mark": r"[^.,;:!?'\"()-]+",
           "symbol": r"[^#*$%&|<>=+_/\\@^~{}\[\]]+"}


class Reference(NamedTuple):
    """What prose in one language is made of."""

    words: Mapping[str, float]  # shares of its most common words, in lower case
    classes: Sequence[float] = (0.014, 0.001, 0.024, 0.0, 0.163)  # as OUTSIDE, then white space


#: The most common words of a language follow Zipf's law closely enough to share their shares.
_SHARES = (0.054, 0.032, 0.023, 0.018, 0.014, 0.012, 0.010, 0.009)
REFERENCES = {language: Reference(dict(zip(words.split(), _SHARES))) for language, words in {
    "en": "the of and to a in is that",
    "de": "der die und in den von zu das",
    "fr": "de la le et les des en un",
    "es": "de la que el en y los se",
}.items()}


def js_distance(shares: Sequence[Column], reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms; what is missing to 1 is one more bin."""
    rest = F.greatest(1 - sum(shares[1:], shares[0]), F.lit(0.0))
    terms = []
    for p, q in zip([*shares, rest], [*reference, 1 - sum(reference)]):
        terms.append(F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0))
        if q > 0:
            terms.append(q * F.log2(2 * q / (p + q)))
    return F.sqrt(F.greatest(sum(terms[1:], terms[0]) / 2, F.lit(0.0)))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three words that occur twice or more in the text.

    Only texts in which a window repeats have their windows sorted, to bring equal ones together.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def starts(places: Column) -> Column:
        twins = F.zip_with(places, F.slice(places, 2, F.size(places)),
                           lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull()))))

    def places(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    return _with(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        _with(places(hashes), lambda found: _with(starts(found), covered))))


def measure_quality(docs: DataFrame, references: Mapping[str, Reference] = REFERENCES, text: str = "text", lang: str = "lang",
                    min_words: int = 50, max_repeated: float = 0.5, max_class_distance: float = 0.15,
                    max_word_distance: float = 0.25, short_text_allowance: float = 8.0) -> DataFrame:
    """Add quality measures and the verdict ``kept`` to every row; rows never meet, so none can be lost.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word equal to an earlier
    line), ``n_repeat_words`` (words in windows of three that occur more than once), ``base_failed``,
    ``class_distance`` and ``word_distance`` to the nearest reference, and ``kept``. ``base_failed`` holds
    for fewer than ``min_words`` words or more than ``max_repeated`` repeated ones. A null or empty text
    has no words and fails. Otherwise a text is kept unless a distance is above its limit; the limits are
    wider by ``short_text_allowance`` divided by the number of words, as small samples stray. Columns of these names are replaced; all others stay.

    ``word_distance`` has no limit for texts in a language without a reference, by the code in the column ``lang``
    ("pt", "pt-BR"). Texts with no code or "und", or all if there is no such column, must be near one of the references.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                "class_distance", "word_distance", "kept"]
    code = F.split(F.lower(F.trim(F.col(lang))), "[-_]")[0] if lang in docs.columns else F.lit(None)
    unknown_words = F.coalesce(~code.isin("", "und", *references), F.lit(False))
    common = sorted({word for reference in references.values() for word in reference.words})

    def nearest(distances: list[Column]) -> Column:
        return F.array_min(F.array(*distances))

    def word_distance(words: Column) -> Column:
        def among(found: Column) -> Column:
            return F.array(*[F.size(F.filter(found, F.lit(word).__eq__)) / F.greatest(F.size(words), F.lit(1))
                             for word in common])

        def distance(shares: Column) -> Column:
            return nearest([js_distance([shares[common.index(w)] for w in r.words], list(r.words.values()))
                            for r in references.values()])

        return _with(_with(F.filter(words, lambda word: word.isin(common)), among), distance)

    def class_distance(content: Column, special: Column, word_chars: Column) -> Column:
        chars = F.greatest(F.length(content), F.lit(1))
        classes = F.array(*[F.length(F.regexp_replace(special, outside, "")) / chars for outside in OUTSIDE.values()],
                          1 - word_chars / chars)
        return _with(classes, lambda shares: nearest([js_distance([shares[i] for i in range(len(OUTSIDE) + 1)],
                                                                  r.classes) for r in references.values()]))

    def distinct_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    def counts(x: Column) -> Column:
        return F.struct(
            x["content"].alias("content"), x["words"].alias("words"), x["special"].alias("special"),
            F.size(x["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(x["special"], r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _with(F.filter(F.split(x["content"], "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                  distinct_lines).cast("long").alias("n_dup_lines"),
            _repeated_words(x["words"]).cast("long").alias("n_repeat_words"))

    def rules(x: Column) -> Column:
        failed = (x["n_words"] < min_words) | (x["n_repeat_words"] > max_repeated * x["n_words"])
        return F.struct(*[x[c].alias(c) for c in measures[:5]], failed.alias("base_failed"),
                        class_distance(x["content"], x["special"], x["word_chars"]).alias("class_distance"),
                        word_distance(x["words"]).alias("word_distance"))

    def verdict(x: Column) -> Column:
        allowance = short_text_allowance / F.greatest(x["n_words"], F.lit(1))
        kept = (~x["base_failed"] & (x["class_distance"] <= max_class_distance + allowance)
                & (unknown_words | (x["word_distance"] <= max_word_distance + allowance)))
        return F.struct(*[x[c].alias(c) for c in measures[:-1]], kept.alias("kept"))

    content = F.coalesce(F.col(text), F.lit(""))
    parts = F.struct(content.alias("content"), F.array_remove(F.split(content, SPACES), "").alias("words"),
                     F.regexp_replace(content, SMALL_LETTERS_AND_SPACES, "").alias("special"))
    others = [c for c in docs.columns if c not in measures]
    return (docs.select(*others, _with(_with(_with(parts, counts), rules), verdict).alias("_measured"))
            .select(*others, *[F.col("_measured")[c].alias(c) for c in measures]))
