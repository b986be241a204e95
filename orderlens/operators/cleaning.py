"""Current order items with the spelling of countries, segments and statuses corrected, and country codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import composed, stripped
from orderlens.schema import KNOWN_STATUSES
from orderlens.sources.records import CURRENT_ORDER_ITEMS_SQL

SEGMENTS = ("Consumer", "Corporate", "Home Office")


def known_spelling(column: str, known: tuple[str, ...]) -> Column:
    """The known text that a column equals but for case and outer white space, else the column unchanged.

    No known text holds a letter that Unicode composition could bring about, so that needs no step here.
    """
    spellings = F.create_map(*[F.lit(x) for k in known for x in (k.lower(), k)])
    return F.coalesce(F.try_element_at(spellings, F.lower(stripped(column))), F.col(column))


def clean_order_items(items: DataFrame, codes: DataFrame, countries: DataFrame | None = None) -> DataFrame:
    """Items with ``order_country``, ``segment`` and ``status`` as they should be written, and the country's ``ioc``.

    Texts match if they are equal in Unicode NFC, lower case and without outer white
    space.  A country takes the spelling of the lookup (of several, the first in
    code-point order) and the first code that it has there; without a match it is
    only put in NFC and stripped.  Segments and statuses without a match stay as
    they are, as does NULL.  Cleaning cleaned items changes nothing.

    Countries are matched once per distinct text.  ``countries`` may name a table that
    is cheaper to read than ``items`` and has all their values of ``order_country``.
    """
    plain = stripped(composed("country"))
    lookup = (codes.select(plain.alias("spelling"), "ioc").groupBy(F.lower("spelling").alias("match"))
              .agg(F.min("spelling").alias("spelling"), F.min("ioc").alias("ioc")))
    texts = (items if countries is None else countries).select(F.col("order_country").alias("country")).distinct()
    texts = texts.where("country IS NOT NULL").select("country", plain.alias("plain"))
    cleaned = texts.join(lookup, F.lower("plain") == F.col("match"), "left").select(
        F.col("country").alias("order_country"), F.coalesce("spelling", "plain").alias("cleaned"), "ioc")
    changed = {"order_country": F.col("cleaned"), "segment": known_spelling("segment", SEGMENTS),
               "status": known_spelling("status", KNOWN_STATUSES)}
    rest = [c for c in items.columns if c != "ioc"]
    return items.select(rest).join(cleaned, "order_country", "left").select(
        *[changed.get(c, F.col(c)).alias(c) for c in rest], "ioc")


def _duck_plain(text: str) -> str:
    return rf"regexp_replace(nfc_normalize({text}), '^\s+|\s+$', '', 'g')"


def _duck_known(column: str, known: tuple[str, ...]) -> str:
    cases = " ".join(f"WHEN '{k.lower()}' THEN '{k}'" for k in known)
    return f"CASE lower({_duck_plain(column)}) {cases} ELSE {column} END AS {column}"


# Reference SQL (DuckDB, views ``order_records`` and ``country_codes``).
CLEANED_ORDER_ITEMS_SQL = f"""
WITH c AS (
  SELECT lower({_duck_plain('country')}) AS match, min({_duck_plain('country')}) AS spelling, min(ioc) AS ioc
  FROM country_codes GROUP BY 1
)
SELECT i.* REPLACE (coalesce(spelling, {_duck_plain('order_country')}) AS order_country,
                    {_duck_known('segment', SEGMENTS)}, {_duck_known('status', KNOWN_STATUSES)}), ioc
FROM ({CURRENT_ORDER_ITEMS_SQL}) i LEFT JOIN c ON lower({_duck_plain('order_country')}) = match
"""
