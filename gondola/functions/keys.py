"""Product keys and reading order.

A product key is the display name with the mis-decoded cent sign repaired,
spaces turned into underscores and the result lower-cased, so feed spellings
that differ only in case or spacing land on one key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cent sign as it appears after a UTF-8 page was decoded as Latin-1, and its repair.
MISDECODED_CENT = "Â¢"
CENT = "¢"


def product_key(name: Column | str) -> Column:
    """Key of a product name: repair 'Â¢' to '¢', each space to '_', then lower case."""
    col = F.col(name) if isinstance(name, str) else name
    repaired = F.replace(col, F.lit(MISDECODED_CENT), F.lit(CENT))
    return F.lower(F.replace(repaired, F.lit(" "), F.lit("_")))


def display_name(key: Column | str) -> Column:
    """Readable name of a key: every '_' shown as a space."""
    col = F.col(key) if isinstance(key, str) else key
    return F.replace(col, F.lit("_"), F.lit(" "))


def usable_price(price: Column | str) -> Column:
    """True when a raw price is a number: neither NULL nor NaN."""
    col = F.col(price) if isinstance(price, str) else price
    return col.isNotNull() & ~F.isnan(col)


def event_order(observed_at: str = "observed_at", reading_id: str = "reading_id") -> Column:
    """One exact DECIMAL(38,0) that sorts rows by (timestamp, BIGINT id), e.g. (observed_at, reading_id).

    Packing both into one fixed-width value lets ``min_by`` pick the first
    reading of a group inside a hash aggregate with map-side combine, instead
    of a sort-based aggregate over a struct.  The id is shifted to be
    non-negative so the packing is order-preserving for every BIGINT.
    """
    micros = F.unix_micros(F.col(observed_at)).cast("decimal(38,0)")
    shifted_id = F.col(reading_id).cast("decimal(20,0)") + F.lit("9223372036854775808").cast("decimal(20,0)")
    return micros * F.lit("100000000000000000000").cast("decimal(21,0)") + shifted_id
