"""Marketplace table schemas: columns, types, length limits and keys."""

from dataclasses import dataclass

TEXT = "string"
SMALLINT = "smallint"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
MONEY = "decimal(12,2)"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, `parent` names the referenced table."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. CSV fields are mapped to `fields` by position."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


def _id(name: str, parent: str | None = None) -> Field:
    return Field(name, TEXT, 64, required=True, parent=parent)


CUSTOMERS = Table(
    "customers",
    (
        _id("customer_id"),
        _id("customer_unique_id"),
        Field("customer_zip_code_prefix", TEXT, 16),
        Field("customer_city", TEXT, 128),
        Field("customer_state", TEXT, 2),
    ),
    primary_key=("customer_id",),
)

SELLERS = Table(
    "sellers",
    (
        _id("seller_id"),
        Field("seller_zip_code_prefix", TEXT, 16),
        Field("seller_city", TEXT, 128),
        Field("seller_state", TEXT, 2),
    ),
    primary_key=("seller_id",),
)

# The misspelling "lenght" matches the marketplace's exports.
PRODUCTS = Table(
    "products",
    (
        _id("product_id"),
        Field("product_category_name", TEXT, 128),
        Field("product_name_lenght", INT),
        Field("product_description_lenght", INT),
        Field("product_photos_qty", INT),
        Field("product_weight_g", INT),
        Field("product_length_cm", INT),
        Field("product_height_cm", INT),
        Field("product_width_cm", INT),
    ),
    primary_key=("product_id",),
)

CATEGORY_TRANSLATION = Table(
    "category_translation",
    (
        Field("product_category_name", TEXT, 128, required=True),
        Field("product_category_name_english", TEXT, 128),
    ),
    primary_key=("product_category_name",),
)

GEOLOCATION = Table(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix", TEXT, 16),
        Field("geolocation_lat", DOUBLE),
        Field("geolocation_lng", DOUBLE),
        Field("geolocation_city", TEXT, 128),
        Field("geolocation_state", TEXT, 2),
    ),
)

ORDERS = Table(
    "shop_orders",
    (
        _id("order_id"),
        _id("customer_id", parent="customers"),
        Field("order_status", TEXT, 32),
        Field("order_purchase_timestamp", TIMESTAMP),
        Field("order_approved_at", TIMESTAMP),
        Field("order_delivered_carrier_date", TIMESTAMP),
        Field("order_delivered_customer_date", TIMESTAMP),
        Field("order_estimated_delivery_date", TIMESTAMP),
    ),
    primary_key=("order_id",),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        _id("order_id", parent="shop_orders"),
        Field("order_item_id", INT, required=True),
        _id("product_id", parent="products"),
        _id("seller_id", parent="sellers"),
        Field("shipping_limit_date", TIMESTAMP),
        Field("price", MONEY),
        Field("freight_value", MONEY),
    ),
    primary_key=("order_id", "order_item_id"),
)

PAYMENTS = Table(
    "payments",
    (
        _id("order_id", parent="shop_orders"),
        Field("payment_sequential", INT, required=True),
        Field("payment_type", TEXT, 32),
        Field("payment_installments", INT),
        Field("payment_value", MONEY),
    ),
    primary_key=("order_id", "payment_sequential"),
)

REVIEWS = Table(
    "reviews",
    (
        _id("review_id"),
        _id("order_id", parent="shop_orders"),
        Field("review_score", SMALLINT),
        Field("review_comment_title", TEXT),
        Field("review_comment_message", TEXT),
        Field("review_creation_date", TIMESTAMP),
        Field("review_answer_timestamp", TIMESTAMP),
    ),
    primary_key=("review_id", "order_id"),
)

# The nine tables of a delivery, in dependency order (parents before children).
TABLES = (
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    CATEGORY_TRANSLATION,
    GEOLOCATION,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
)
TABLE_NAMES = [table.name for table in TABLES]
TABLES_BY_NAME = dict(zip(TABLE_NAMES, TABLES))

# The order change feed: one full order row per update.
ORDER_UPDATES = Table(
    "order_updates",
    (
        Field("update_id", BIGINT, required=True),
        Field("updated_at", TIMESTAMP, required=True),
        Field("received_at", TIMESTAMP, required=True),
        *ORDERS.fields,
    ),
)

# Raw, unvalidated CSV data, one row per record. A file's header has record_no 0.
CSV_RECORDS = Table(
    "csv_records",
    (
        Field("record_id", BIGINT, required=True),
        Field("delivery", TEXT, required=True),
        Field("table_name", TEXT, required=True),
        Field("file_name", TEXT, required=True),
        Field("record_no", INT, required=True),
        Field("record_text", TEXT, required=True),
    ),
    primary_key=("record_id",),
)

# Orders prejoined with customers, stored as an extra table in a bucketed copy of the tables.
BUYER_ORDERS = Table(
    "buyer_orders", (*ORDERS.fields, *CUSTOMERS.fields[1:]), ORDERS.primary_key
)
