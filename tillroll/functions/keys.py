"""Surrogate keys that are unique across platforms and sites and stable across loads."""

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, lower, md5, unhex

from tillroll.platforms import RESERVATION_PLATFORM, TICKET_PLATFORM

# Template for each identifier. A *_key is the MD5 of the rendered template; a source_* id is left unhashed.
KEY_TEMPLATES = {
    RESERVATION_PLATFORM: {
        "venue_key": "hopscotch|operator|{operator_key}",
        "customer_key": "hopscotch|patron|{patron_key}",
        "booking_key": "hopscotch|reservation|{reservation_key}",
        "payment_key": "hopscotch|movement|{movement_key}",
        "source_venue_id": "{operator_key}",
        "source_customer_id": "{patron_key}",
        "source_booking_id": "{reservation_key}",
        "source_payment_id": "{movement_key}",
    },
    TICKET_PLATFORM: {
        "venue_key": "apex|site|{site_no}",
        "customer_key": "apex|site={site_no}|profile|{profile_no}",
        "booking_key": "apex|site={site_no}|ticket|{ticket_no}",
        "payment_key": "apex|site={site_no}|settlement|{settle_no}",
        "source_venue_id": "{site_no}",
        "source_customer_id": "{site_no}-{profile_no}",
        "source_booking_id": "{site_no}-{ticket_no}",
        "source_payment_id": "{site_no}-{settle_no}",
    },
}


def _render_template(template: str) -> Column:
    """Substitute each ``{column}`` in the template. Any null column yields null, which prevents key collisions."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts += [f"'{literal}'"] if literal else []
        parts += [f"string({column})"] if column else []
    return expr(f"concat({', '.join(parts)})")


def build_identifier(platform: str, name: str) -> Column:
    """Build a surrogate key or source ID from the platform's natural key columns."""
    rendered = _render_template(KEY_TEMPLATES[platform][name])
    return md5(rendered) if name.endswith("_key") else rendered


def with_keys(df: DataFrame, platform: str, *names: str) -> DataFrame:
    """Add ``platform`` and the named identifier columns to one platform's rows."""
    return df.withColumns(
        {
            "platform": lit(platform),
            **{name: build_identifier(platform, name) for name in names},
        }
    )


def get_id_columns(platform: str, *names: str) -> list[str]:
    """Return the distinct source columns used to build the named identifiers."""
    fields = (
        column
        for name in names
        for _, column, _, _ in Formatter().parse(KEY_TEMPLATES[platform][name])
    )
    return list(dict.fromkeys(filter(None, fields)))


def pack_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Convert hex keys to 16-byte binary, which preserves sort order and halves their shuffle size."""
    return df.withColumns({key: unhex(key) for key in keys})


def unpack_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Convert binary keys from :func:`pack_keys` back to lowercase hex."""
    return df.withColumns({key: lower(F.hex(key)) for key in keys})


def anonymous_person_key() -> Column:
    """Build the person key for an unmatched customer from its ``customer_key``."""
    return md5(_render_template("unmatched|{customer_key}"))


def email_person_key(email: Column) -> Column:
    """Build the person key from a normalized email, or return null if the email is null."""
    return md5(concat(lit("email|"), email))


def person_key() -> Column:
    """Build the person key from the normalized ``email``, falling back to a per-customer key if it is null."""
    return coalesce(email_person_key(col("email")), anonymous_person_key())
