"""Business keys (``bk_``) and hash keys (``hk_``) that identify entities in the vault."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import md5

from starvault.functions.text import digest, normalise_text
from starvault.schemas import (
    AMOUNT_COLUMNS,
    ENTITIES,
    KEYED_SALES,
    STAGED_SALES,
    Entity,
)
from starvault.sources.warehouse import Snapshot, Transaction, create_sandbox

# Input columns of each hash key. The business key uses only the first column, so a rename or an
# amendment produces a new hash key for the same business key.
KEY_COLUMNS = {
    "customer": ("customer_id", "customer_name"),
    "product": ("product_id", "product_name"),
    "store": ("store_id", "store_name"),
    "transaction": ("transaction_id", "quantity", "transaction_date", *AMOUNT_COLUMNS),
}


def build_key_columns(entity: Entity) -> dict[str, Column]:
    """Return the entity's business key and hash key expressions by column name.

    Both ignore case and surrounding spaces. The business key is null for a null id; the hash key
    is never null.
    """
    hash_inputs = [normalise_text(column) for column in KEY_COLUMNS[entity.name]]
    return {entity.business_key: md5(hash_inputs[0]), entity.key: digest(*hash_inputs)}


def with_keys(staged: DataFrame) -> DataFrame:
    """Add the eight business and hash key columns to staged sales."""
    key_exprs = {
        name: expr
        for entity in ENTITIES
        for name, expr in build_key_columns(entity).items()
    }
    return KEYED_SALES.conform(staged.withColumns(key_exprs))


def read_keyed_sales(snapshot: Snapshot) -> DataFrame:
    """Return the staging table with keys computed on read, so a query computes only the keys it uses."""
    return with_keys(snapshot.read(STAGED_SALES))


def store_keyed_sales(txn: Transaction, staged: DataFrame) -> DataFrame:
    """Overwrite the keyed staging table and return its stored rows."""
    return txn.replace(KEYED_SALES, with_keys(staged))


def hash_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed staging table: every staged sale with its business and hash keys."""
    warehouse = create_sandbox(spark, data_dir)
    with warehouse.transaction() as txn:
        store_keyed_sales(txn, txn.read(STAGED_SALES))
    return warehouse.read(KEYED_SALES)
