"""Scoring requests submitted as text: parsing, form rules, quarantine and
the prediction history.

A request table has a key column and one text column per model input.
Numeric fields are parsed with :func:`kestrel.functions.numbers.parse_number`;
a field that cannot be used is reported, not guessed.  Successful requests
are appended to a history table, failed ones to a quarantine table with one
row per failing field, so a bad field never stops the other requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import parse_number
from kestrel.functions.text import SPACE_CLASS

# The closed lists and ranges of the vehicle request form.
VEHICLE_CHOICES = {
    "fuel_type": ("Petrol", "Diesel", "CNG"),
    "seller_type": ("Dealer", "Individual"),
    "transmission": ("Manual", "Automatic"),
}
YEAR_RANGE = (1990, 2025)
OWNER_RANGE = (0, 3)
# A form number: optional '-', digits, optional fraction and exponent; nothing else.
FORM_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def dedupe(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per key; rows sharing a key are copies of one delivery."""
    return requests.dropDuplicates([key])


def _problem(raw: Column, value: Column) -> Column:
    return (
        F.when(raw.isNull(), F.lit("absent"))
        .when(~raw.rlike(rf"(?U)[^{SPACE_CLASS}]"), F.lit("empty"))
        .when(value.isNull(), F.lit("malformed"))
    )


def _with_values(requests: DataFrame, numeric: list[str]) -> DataFrame:
    # Each field is parsed once into its own column; the reasons below reuse it.
    return requests.select("*", *[parse_number(F.col(f"`{c}`")).alias(f"_v_{c}") for c in numeric])


def parse_fields(requests: DataFrame, numeric: list[str], absent_is_zero: bool = False) -> DataFrame:
    """Replace each numeric text field by its double value and add ``error``.

    ``error`` lists the unusable fields with their reason ('absent', 'empty'
    or 'malformed'), or is null when every field parses.  With
    ``absent_is_zero`` a null field counts as 0 instead of an error.
    """
    staged = _with_values(requests, numeric)
    problems, values = [], {}
    for c in numeric:
        raw, value = F.col(f"`{c}`"), F.col(f"_v_{c}")
        problem = _problem(raw, value)
        if absent_is_zero:
            problem = F.when(raw.isNotNull(), problem)
            value = F.when(raw.isNull(), F.lit(0.0)).otherwise(value)
        values[c] = value
        problems.append(F.when(problem.isNotNull(), F.concat(F.lit(f"{c} "), problem)))
    error = F.concat_ws("; ", *problems)
    cols = [values[c].alias(c) if c in values else F.col(f"`{c}`") for c in requests.columns]
    message = F.when(error != F.lit(""), F.concat(F.lit("could not parse: "), error))
    return staged.select(*cols, message.alias("error"))


def field_failures(requests: DataFrame, key: str, numeric: list[str]) -> DataFrame:
    """One row per request and unusable numeric field: (key, field, reason)."""
    staged = _with_values(requests.select(key, *numeric), numeric)
    cells = F.array(
        *[F.struct(F.lit(c).alias("field"), _problem(F.col(f"`{c}`"), F.col(f"_v_{c}")).alias("reason")) for c in numeric]
    )
    return staged.select(F.col(key), F.inline(cells)).where(F.col("reason").isNotNull())


def _form_number(col: Column) -> Column:
    return F.when(col.rlike(FORM_NUMBER), col.try_cast("decimal(38,18)"))


def _whole(col: Column) -> Column:
    return col == F.floor(col)


def _decimals(text: Column, most: int) -> Column:
    """Whether a form number of any size has at most ``most`` decimals, from its digits and exponent."""
    part = lambda k: F.regexp_extract(text, r"^-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$", k)
    exponent = F.coalesce(F.nullif(part(3), F.lit("")).try_cast("decimal(38,0)"), F.lit(0))
    digits = F.concat(part(1), part(2))
    kept = F.regexp_replace(digits, "0+$", "")
    return text.rlike(FORM_NUMBER) & ((kept == "") | (F.length(part(2)) - exponent - (F.length(digits) - F.length(kept)) <= most))


def vehicle_form_rules(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """The vehicle form's rules per request: ``valid`` and the ``failed`` fields in column order."""
    year = _form_number(F.col("year"))
    owner = _form_number(F.col("owner"))
    ok = {
        "year": year.isNotNull() & _whole(year) & year.between(*YEAR_RANGE),
        "present_price": _decimals(F.col("present_price"), 2),
        "kms_driven": _decimals(F.col("kms_driven"), 0),
        "owner": owner.isNotNull() & _whole(owner) & owner.between(*OWNER_RANGE),
    }
    for c, allowed in VEHICLE_CHOICES.items():
        ok[c] = F.col(c).isin(list(allowed))
    failed = F.filter(
        F.array(*[F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in ok.items()]),
        lambda x: x.isNotNull(),
    )
    return requests.select(F.col(key), (F.size(failed) == 0).alias("valid"), failed.alias("failed"))


def append_new(rows: DataFrame, history, key: str) -> DataFrame:
    """Rows whose key is not yet in ``history`` (a DataFrame, or None when empty)."""
    if history is None:
        return rows
    return rows.join(history.select(key), key, "left_anti")
