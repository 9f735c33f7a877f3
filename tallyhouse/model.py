"""The shop's data model: eight source tables, their incremental feeds, and data quality rules."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.operators.quality import Rule

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Ingestion metadata columns that the landing area prepends to every feed row.
ARRIVAL_SCHEMA = _build_schema(
    row_seq=LongType(), delivery_no=IntegerType(), landed_at=TimestampNTZType()
)
ARRIVAL_ORDER = ("delivery_no", "row_seq")


@dataclass(frozen=True)
class Source:
    """A source table with its raw column names, including any misspellings.

    ``feed`` names the incremental feed that follows the initial full export. A fact table has increasing ids, and its
    updates mostly affect recent rows. ``aliases`` are alternative names under which its files may land. The primary key
    is the first column, unless ``key_column`` is set.
    """

    name: str
    schema: StructType
    feed: str | None = None
    is_fact: bool = False
    aliases: tuple[str, ...] = ()
    key_column: str | None = None

    @classmethod
    def undeclared(cls, name: str, key: str) -> "Source":
        """Create a source of unknown size whose schema will be inferred from its files."""
        return cls(name, StructType(), is_fact=True, key_column=key)

    @property
    def key(self) -> str:
        return self.key_column or self.schema.names[0]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def feed_schema(self) -> StructType:
        return StructType(ARRIVAL_SCHEMA.fields + self.schema.fields)


CATEGORIES = Source(
    "categories",
    _build_schema(category_id=ID, category_name=TEXT, description_text=TEXT),
)
CUSTOMERS = Source(
    "customers",
    _build_schema(
        customer_id=ID, customer_name=TEXT, contract_name=TEXT, city=TEXT, country=TEXT
    ),
    feed="customer_feed",
)
EMPLOYEES = Source(
    "employees",
    _build_schema(
        employee_id=ID,
        last_name=TEXT,
        first_name=TEXT,
        birth_date=TEXT,
        photo=TEXT,
        notes=TEXT,
    ),
)
ORDERS = Source(
    "order_headers",
    _build_schema(
        order_id=ID, customer_id=ID, employee_id=ID, order_date=TEXT, shipper_id=ID
    ),
    feed="order_feed",
    is_fact=True,
    aliases=("orders",),
)
DETAILS = Source(
    "order_details",
    _build_schema(
        order_detail_id=ID, order_id=ID, product_id=ID, quantity=IntegerType()
    ),
    feed="detail_feed",
    is_fact=True,
    aliases=("ordersdetails",),
)
PRODUCTS = Source(
    "products",
    _build_schema(
        product_id=ID,
        product_name=TEXT,
        suppliers_id=ID,
        category_id=ID,
        unit=TEXT,
        price=MONEY,
    ),
    feed="product_feed",
)
SHIPPERS = Source("shippers", _build_schema(shipper_id=ID, shipper_name=TEXT))
SUPPLIERS = Source(
    "suppliers",
    _build_schema(supplier_id=ID, suppliers_name=TEXT, city=TEXT, country=TEXT),
)

SOURCES = (
    CATEGORIES,
    CUSTOMERS,
    EMPLOYEES,
    ORDERS,
    DETAILS,
    PRODUCTS,
    SHIPPERS,
    SUPPLIERS,
)
SOURCES_WITH_FEEDS = tuple(source for source in SOURCES if source.feed)

# (child table, foreign key column, parent table whose primary key it references)
FOREIGN_KEYS = (
    (ORDERS, "customer_id", CUSTOMERS),
    (ORDERS, "employee_id", EMPLOYEES),
    (ORDERS, "shipper_id", SHIPPERS),
    (DETAILS, "order_id", ORDERS),
    (DETAILS, "product_id", PRODUCTS),
    (PRODUCTS, "suppliers_id", SUPPLIERS),
    (PRODUCTS, "category_id", CATEGORIES),
)

ENRICHED_ORDERS = "orders_enriched"
ENRICHED_ITEMS = "order_items_enriched"
STREAM_QUARANTINES = {
    ENRICHED_ORDERS: "orders_quarantine",
    ENRICHED_ITEMS: "order_items_quarantine",
}

# Data quality rules for the two enriched tables.
ORDER_RULES = (
    Rule("valid_order_id", "order_id IS NOT NULL"),
    Rule("valid_order_date", "order_date IS NOT NULL"),
    Rule("valid_customer", "customer_name IS NOT NULL"),
)
ITEM_RULES = (
    Rule("valid_order_id", "order_id IS NOT NULL"),
    Rule("valid_product", "product_name IS NOT NULL"),
    Rule("positive_price", "price > 0"),
    Rule("positive_quantity", "quantity > 0"),
)
RULES = {ENRICHED_ORDERS: ORDER_RULES, ENRICHED_ITEMS: ITEM_RULES}
