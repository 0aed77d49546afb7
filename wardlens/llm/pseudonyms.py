"""Replacing personal data in texts by keyed pseudonyms of the same format, with built-in expressions only.

A pseudonym depends on nothing but the key and the value. Equal values thus stay linked across documents, tables and
runs without a lookup table or a shuffle, and whoever holds the key can restore them. The key's digest is part of the
query plan, so plans and event logs need the same protection as the key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.execution import with_struct_fields
from wardlens.llm.feistel import FeistelCipher, bind
from wardlens.llm.pii_formats import FORMATS, PiiFormat


def _replace_pii(
    text: Column, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> Column:
    """A struct of the new ``text`` and ``n_pseudonyms``. A text without matches is scanned once and not copied."""
    if not cipher.key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    text = text.cast("string")
    candidates = F.lit(
        f"(?<![0-9A-Za-z])(?:{'|'.join(kind.pattern for kind in formats)})"
    )

    def pseudonym(match: Column) -> Column:
        choices = (
            F.when(match.rlike(f"^(?:{kind.pattern})$"), kind.replace(match, cipher))
            for kind in formats
        )
        return F.struct(match.alias("old"), F.coalesce(*choices).alias("new"))

    def rebuild(swaps: Column) -> Column:
        def rejoin(gap: Column, swap: Column) -> Column:
            return F.concat(gap, F.coalesce(swap["new"], swap["old"], F.lit("")))

        rejoined = F.array_join(
            F.zip_with(F.split(text, candidates), swaps, rejoin), ""
        )
        valid = F.array_size(F.filter(swaps, lambda swap: swap["new"].isNotNull()))
        return F.struct(
            F.when(F.array_size(swaps) > 0, rejoined).otherwise(text).alias("text"),
            F.coalesce(valid, F.lit(0)).cast("long").alias("n_pseudonyms"),
        )

    return bind(
        F.transform(F.regexp_extract_all(text, candidates, 0), pseudonym), rebuild
    )


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace every valid value of ``formats`` in ``text``, and add their number as ``n_pseudonyms``.

    Card and bank account numbers, social security and phone numbers, network addresses and dates become other valid
    values, written the same way. Email addresses and credentials keep the class of each character. A text keeps its
    length, and a match that fails validation stays as it is. As in any random permutation, about one value per
    domain is its own pseudonym.

    Each row is rewritten on its own, so repeated rows and null ids need no care. A null text stays null, with no
    pseudonyms. Other columns are kept, except that one called ``n_pseudonyms`` is replaced.
    """
    return with_struct_fields(
        docs, _replace_pii(F.col("text"), FeistelCipher(key), formats)
    )


def pseudonymise_column(
    text: Column, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """The text that :func:`pseudonymise` gives, for any column."""
    return _replace_pii(text, FeistelCipher(key), formats)["text"]


def depseudonymise_column(
    text: Column, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """The text before it was pseudonymised with the same key and formats."""
    return _replace_pii(text, FeistelCipher(key, backward=True), formats)["text"]
