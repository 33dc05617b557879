"""Customer, product, store and transaction satellite versions derived from staged sales.

A version is a satellite row without its validity period: the hash key, the descriptive
attributes and the ``hash_diff`` used for change detection.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, trim

from starvault.functions.text import digest, normalise_text
from starvault.functions.values import (
    parse_amount,
    round_to_cents,
    day,
    has_invalid_amount,
    format_amount,
)
from starvault.schemas import (
    AMOUNT_COLUMNS,
    CUSTOMER,
    PRODUCT,
    SALE_COLUMNS,
    STORE,
    TRANSACTION,
    Entity,
)
from starvault.staging.keys import build_key_columns


def _with_customer_details(keyed: DataFrame) -> DataFrame:
    phone = expr("CAST(phone AS string)")
    hash_diff = digest(
        "hk_customer", normalise_text("customer_name"), normalise_text("email"), phone
    )
    return keyed.withColumns({"phone": phone, "hash_diff": hash_diff})


def _with_product_details(keyed: DataFrame) -> DataFrame:
    price = round_to_cents("price", digits=10)
    attributes = (
        normalise_text("product_name"),
        normalise_text("category"),
        format_amount(price),
    )
    return keyed.withColumns(
        {"price": price, "hash_diff": digest("hk_product", *attributes)}
    )


def _with_store_details(keyed: DataFrame) -> DataFrame:
    hash_diff = digest(
        "hk_store", normalise_text("store_name"), normalise_text("location")
    )
    return keyed.withColumn("hash_diff", hash_diff)


def _with_transaction_details(keyed: DataFrame) -> DataFrame:
    """Add typed amounts and ``hash_diff``. Unlike other satellites, hash raw text (id, quantity, date)."""
    price = round_to_cents("price")
    hash_diff = digest(
        "hk_transaction",
        "transaction_id",
        "quantity",
        format_amount(price),
        "transaction_date",
        *map(trim, AMOUNT_COLUMNS),
    )
    amounts = {name: parse_amount(name) for name in AMOUNT_COLUMNS}
    valid_df = keyed.filter(~has_invalid_amount(*AMOUNT_COLUMNS))
    return valid_df.withColumns({"price": price, **amounts, "hash_diff": hash_diff})


_DETAIL_TRANSFORMS = {
    CUSTOMER: _with_customer_details,
    PRODUCT: _with_product_details,
    STORE: _with_store_details,
    TRANSACTION: _with_transaction_details,
}


def get_source_columns(entity: Entity) -> list[str]:
    """Return the staged columns needed to build a version of ``entity``."""
    return [
        name
        for name in SALE_COLUMNS
        if name in (entity.id_column, *entity.satellite.columns)
    ]


def build_versions(entity: Entity, sales_df: DataFrame) -> DataFrame:
    """Derive the hash key, typed attributes and ``hash_diff`` from the :func:`get_source_columns` columns.

    Other columns pass through. Transactions with unparseable amounts are dropped. Hashing is
    the expensive part of a load, so callers deduplicate the sales first.
    """
    return build_versions_from_keyed(
        entity, sales_df.withColumn(entity.key, build_key_columns(entity)[entity.key])
    )


def build_versions_from_keyed(entity: Entity, keyed: DataFrame) -> DataFrame:
    """Like :func:`build_versions`, but use the existing hash key column."""
    return _DETAIL_TRANSFORMS[entity](keyed)


def with_unreadable_dates(keyed: DataFrame) -> DataFrame:
    """Return sales with unparseable dates, which the vault loads but monthly marts exclude."""
    return keyed.filter(isnotnull("transaction_date") & isnull(day("transaction_date")))


def with_unreadable_amounts(keyed: DataFrame) -> DataFrame:
    """Return sales with unparseable amounts, which the transaction satellite rejects."""
    return keyed.filter(has_invalid_amount(*AMOUNT_COLUMNS))
