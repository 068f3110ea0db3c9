"""Prices and exchange rates. Conversion uses decimals because floating-point products can round to the wrong cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playshelf.functions import json_text
from playshelf.functions.scalars import ColumnOrName, as_column, bind, integer

BASE_CURRENCY = "BRL"
NO_CURRENCY = "-"

PRICE_TYPE = "decimal(10,2)"
RATE_TYPE = "decimal(27,18)"
CONVERTED_PRICE_TYPE = "decimal(20,2)"


def fill_missing_currency(currency: ColumnOrName) -> Column:
    """Replace a null currency code with the placeholder for games that have no price."""
    return F.coalesce(currency, F.lit(NO_CURRENCY))


def price_from_cents(cents: ColumnOrName) -> Column:
    """Convert the store's price field to currency units. The field is in hundredths for every currency."""
    return integer(cents) / 100


def displayed_amount(text: ColumnOrName) -> Column:
    """Parse the amount from a formatted price such as ``R$ 2.450,50`` or ``¥ 3,120``.

    A period or comma is treated as the decimal separator only if it is followed by exactly two final digits.
    """
    digits = F.regexp_replace(text, "[^0-9]", "")
    exponent = F.when(
        as_column(text).rlike(r"[0-9][^0-9]*[.,][0-9]{2}[^0-9]*\z"), "e-2"
    ).otherwise("")
    return F.concat(digits, exponent).try_cast("double")


def extract_bid_rate(body: ColumnOrName, currency: ColumnOrName) -> Column:
    """Extract a currency's bid rate against ``BASE_CURRENCY`` from a quote response, or null if it is not positive."""
    quote = json_text.get_field(
        json_text.parse(body), F.concat(as_column(currency), F.lit(BASE_CURRENCY))
    )
    return bind(
        json_text.text_at(quote, "bid").try_cast(RATE_TYPE),
        lambda bid: F.when(bid > 0, bid),
    )


def fill_missing_rate(rate: ColumnOrName) -> Column:
    """Default the exchange rate to 1 for currencies that have no quote."""
    return F.coalesce(rate, F.lit(1).cast(RATE_TYPE))


def convert_price(price: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply price by rate using exact decimal arithmetic, rounding half up to two decimal places."""
    return F.round(
        as_column(price).cast(PRICE_TYPE) * as_column(rate).cast(RATE_TYPE), 2
    ).cast(CONVERTED_PRICE_TYPE)
