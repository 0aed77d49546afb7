"""Format-preserving pseudonymisation of dates.

All formats share one permutation of the dates, so a date gets the same pseudonym in every format that can represent
any date, such as ``2024-02-29``, ``02/29/2024`` or ``29 Feb 2024``. Formats that fit only some dates, such as those
with a single digit or a full month name, cycle-walk the permutation to the next date that also fits.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.llm.feistel import FeistelCipher, bind

# Dates from 1900 to 2099 are permuted within that domain of 73,049 days, which factors as 17 x 4,297.
MIN_DATE = date(1900, 1, 1)
DAY_ROWS, DAY_COLUMNS = 17, 4297
MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [name[:3] for name in MONTHS]

YEAR = r"(?:19|20)\d\d"
MONTH_NAMES = "|".join(MONTHS + SHORT_MONTHS)
MONTH = f"(?=[A-S])(?:{MONTH_NAMES}|{MONTH_NAMES.upper()})"
DIGIT_FIRST_PATTERNS = (
    *(
        rf"{YEAR}[{sep}]\d\d?[{sep}]\d\d?|\d\d?[{sep}]\d\d?[{sep}]{YEAR}"
        for sep in "-/."
    ),
    rf"\d\d?[ -]{MONTH}(?:-|,? ){YEAR}",
)
MONTH_FIRST_PATTERN = rf"{MONTH}\.? \d\d?,? {YEAR}"


def _parse_date_parts(match: Column) -> Column:
    """Parse a date into its raw ``year``, ``month`` and ``day`` and a ``layout`` format string that reassembles them.

    Slash- or dash-separated dates are read month-first unless the first number exceeds 12. In that case ``least_day``
    requires the pseudonym's day to exceed 12 too, since it would otherwise be parsed as month-first.
    """
    first, second, third = (F.split(match, r"\W+")[index] for index in range(3))
    separators = F.split(match, r"\w+")

    def parse_as(order: str, min_day: int = 1) -> Column:
        raw_parts = dict(zip(order.split(), (first, second, third)))
        placeholders = [
            F.lit({"year": "%1$s", "month": "%2$s", "day": "%3$s"}[name])
            for name in raw_parts
        ]
        layout = F.concat(
            placeholders[0],
            separators[1],
            placeholders[1],
            separators[2],
            placeholders[2],
        )
        fields = (raw_parts[name].alias(name) for name in ("year", "month", "day"))
        return F.struct(
            *fields, layout.alias("layout"), F.lit(min_day).alias("least_day")
        )

    return (
        F.when(match.rlike(f"^{YEAR}"), parse_as("year month day"))
        .when(match.rlike(r"^\d+(?:\.|.[A-Z])"), parse_as("day month year"))
        .when(first.try_cast("int") > 12, parse_as("day month year", min_day=13))
        .otherwise(parse_as("month day year"))
    )


def _format_number_like(template: Column, number: Column) -> Column:
    return F.when(F.length(template) == 1, number.cast("string")).otherwise(
        F.lpad(number.cast("string"), 2, "0")
    )


def _format_month_like(template: Column, month: Column) -> Column:
    names = F.when(F.length(template) == 3, F.lit(SHORT_MONTHS)).otherwise(
        F.lit(MONTHS)
    )
    name = F.element_at(names, month)
    cased_name = F.when(template == F.upper(template), F.upper(name)).otherwise(name)
    return F.when(
        F.length(template) < 3, _format_number_like(template, month)
    ).otherwise(cased_name)


def _rank_to_date(rank: Column) -> Column:
    return F.date_add(F.lit(MIN_DATE), rank.cast("int"))


def date_pseudonym(match: Column, cipher: FeistelCipher) -> Column:
    """Return a pseudonym with the same format and length, or null if the match is not a valid calendar date."""

    def pseudonymise(parts: Column) -> Column:
        def fits_format(rank: Column) -> Column:
            month = F.month(_rank_to_date(rank))
            day = F.day(_rank_to_date(rank))
            month_fits = F.length(
                _format_month_like(parts["month"], month)
            ) == F.length(parts["month"])
            return (
                month_fits
                & (day >= parts["least_day"])
                & ((day < 10) | (F.length(parts["day"]) == 2))
            )

        def format_date(value: Column) -> Column:
            month = _format_month_like(parts["month"], F.month(value))
            return F.printf(
                parts["layout"],
                F.year(value),
                month,
                _format_number_like(parts["day"], F.day(value)),
            )

        def permute_date(rank: Column) -> Column:
            permuted = cipher.permute_among(
                rank, F.lit(DAY_ROWS), F.lit(DAY_COLUMNS), F.lit("date"), fits_format
            )
            return F.when(rank.isNotNull(), bind(_rank_to_date(permuted), format_date))

        month_from_name = F.array_position(
            F.lit(SHORT_MONTHS), F.initcap(F.substring(parts["month"], 1, 3))
        )
        ymd = (
            parts["year"],
            F.coalesce(parts["month"].try_cast("long"), month_from_name),
            parts["day"],
        )
        return bind(
            F.datediff(F.concat_ws("-", *ymd).try_cast("date"), F.lit(MIN_DATE)).cast(
                "long"
            ),
            permute_date,
        )

    return bind(_parse_date_parts(match), pseudonymise)
