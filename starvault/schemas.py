"""Schema definitions for the staging, quarantine and vault tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """A table definition in one warehouse layer. Each field is written as ``"name type"``.

    ``name`` is unique across all layers. In SQL the table is ``<layer>.<name>``, or
    ``<layer>.<sql_name>`` if that is set. ``part`` is an optional low-cardinality SQL expression
    that partitions the table into a folder per value, so jobs can read and replace single partitions.
    """

    layer: str
    name: str
    fields: tuple[str, ...]
    sql_name: str | None = None
    part: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(self.fields)

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split(" ", 1) for field in self.fields)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def no_rows_sql(self) -> str:
        """A query with this table's schema that the optimizer recognizes as an empty relation."""
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.types.items()
        )
        return f"SELECT {null_columns} WHERE false"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``df`` to match this table's schema."""
        return df.selectExpr(
            *(f"CAST({name} AS {data_type})" for name, data_type in self.types.items())
        )


# The fields of a sale record. Order matters, because export fields are mapped by position.
SALE_FIELDS = (
    "transaction_id string",
    "customer_id string",
    "customer_name string",
    "email string",
    "phone bigint",
    "product_id string",
    "product_name string",
    "category string",
    "price double",
    "store_id string",
    "store_name string",
    "location string",
    "quantity string",
    "transaction_date string",
    "total_amount string",
    "cost string",
    "profit string",
)
SALE_COLUMNS = tuple(field.split()[0] for field in SALE_FIELDS)
AMOUNT_COLUMNS = ("total_amount", "cost", "profit")

_LOAD_DATE = "load_date timestamp_ntz"
_LINE_ORIGIN = ("file_name string", "line_no bigint", _LOAD_DATE)

EXPORT_LINES = Table("landing", "export_lines", (*_LINE_ORIGIN, "line_text string"))
CORRECTED_LINES = Table(
    "landing",
    "corrected_lines",
    (
        "file_name string",
        "line_no bigint",
        "corrected_at timestamp_ntz",
        "line_text string",
    ),
)
STAGED_SALES = Table("stg", "etl_sale_data", (*_LINE_ORIGIN, *SALE_FIELDS))
KEYED_SALES = Table(
    "stg0",
    "keyed_sale_data",
    (
        "bk_customer string",
        "hk_customer string",
        "customer_id string",
        "customer_name string",
        "email string",
        "phone bigint",
        "bk_product string",
        "hk_product string",
        "product_id string",
        "product_name string",
        "category string",
        "price double",
        "bk_store string",
        "hk_store string",
        "store_id string",
        "store_name string",
        "location string",
        "bk_transaction string",
        "hk_transaction string",
        "transaction_id string",
        "quantity string",
        "transaction_date string",
        "total_amount string",
        "cost string",
        "profit string",
        _LOAD_DATE,
    ),
    sql_name=STAGED_SALES.name,
)

REJECTED_LINES = Table(
    "quarantine", "rejected_lines", (*_LINE_ORIGIN, "reason string", "line_text string")
)
UNREADABLE_AMOUNTS = Table(
    "quarantine",
    "unreadable_amounts",
    ("hk_transaction string", _LOAD_DATE, *SALE_FIELDS),
)
UNREADABLE_DATES = Table("quarantine", "unreadable_dates", UNREADABLE_AMOUNTS.fields)
LATE_ROWS = Table("quarantine", "overtaken_rows", KEYED_SALES.fields)
# The keys received in each run. They are tracked separately because the vault skips unchanged records.
RECEIVED_KEYS = Table(
    "state",
    "sent_keys",
    (
        "hk_customer string",
        "hk_product string",
        "hk_store string",
        "transaction_id string",
        _LOAD_DATE,
        "replayed_at timestamp_ntz",
    ),
)


def _hub_table(entity: str) -> Table:
    fields = (
        f"bk_{entity} string",
        f"hk_{entity} string",
        f"{entity}_id string",
        _LOAD_DATE,
    )
    return Table("vault", f"hub_{entity}", fields)


def _satellite_table(parent: Table, *fields: str) -> Table:
    scd_fields = (
        "is_actived boolean",
        _LOAD_DATE,
        "end_date timestamp_ntz",
        "hash_diff string",
    )
    return Table("vault", f"{parent.name}_sat_detail", (*fields, *scd_fields))


HUB_CUSTOMER = _hub_table("customer")
HUB_PRODUCT = _hub_table("product")
HUB_STORE = _hub_table("store")
LINK_TRANSACTION = Table(
    "vault",
    "link_transaction",
    (
        "bk_transaction string",
        "hk_transaction string",
        "hk_customer string",
        "hk_product string",
        "hk_store string",
        _LOAD_DATE,
    ),
)

SAT_CUSTOMER = _satellite_table(
    HUB_CUSTOMER,
    "hk_customer string",
    "customer_name string",
    "email string",
    "phone string",
)
SAT_PRODUCT = _satellite_table(
    HUB_PRODUCT,
    "hk_product string",
    "product_name string",
    "category string",
    "price decimal(10,2)",
)
SAT_STORE = _satellite_table(
    HUB_STORE, "hk_store string", "store_name string", "location string"
)
SAT_TRANSACTION = _satellite_table(
    LINK_TRANSACTION,
    "hk_transaction string",
    "transaction_id string",
    "quantity string",
    "price decimal(18,2)",
    "transaction_date string",
    "total_amount decimal(18,2)",
    "cost decimal(18,2)",
    "profit decimal(18,2)",
)


@dataclass(frozen=True)
class Entity:
    """A business entity in the vault, with its hub (the link, for transactions) and its satellite.

    An incoming version closes the other active versions with the same ``close_on`` value.
    """

    name: str
    hub: Table
    satellite: Table
    close_on: str

    @property
    def key(self) -> str:
        return f"hk_{self.name}"

    @property
    def business_key(self) -> str:
        return f"bk_{self.name}"

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"


CUSTOMER = Entity("customer", HUB_CUSTOMER, SAT_CUSTOMER, close_on="hk_customer")
PRODUCT = Entity("product", HUB_PRODUCT, SAT_PRODUCT, close_on="hk_product")
STORE = Entity("store", HUB_STORE, SAT_STORE, close_on="hk_store")
TRANSACTION = Entity(
    "transaction", LINK_TRANSACTION, SAT_TRANSACTION, close_on="transaction_id"
)

PARENTS = (CUSTOMER, PRODUCT, STORE)
ENTITIES = (*PARENTS, TRANSACTION)
VAULT_TABLES = tuple(
    table for entity in ENTITIES for table in (entity.hub, entity.satellite)
)
