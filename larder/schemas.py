"""Source table schemas and the declared warehouse table layouts."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Operational source tables: the order database export and the out-of-stock feed log.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _struct(("client_id", L), ("fullname", S), ("location_area_id", L)),
    "products": _struct(
        ("product_id", L), ("product_name", S), ("aisle_id", L), ("department_id", L)
    ),
    "aisles": _struct(("aisle_id", L), ("aisle", S)),
    "departments": _struct(("department_id", L), ("department", S)),
    "order_lines": _struct(
        ("order_id", L),
        ("product_id", L),
        ("client_id", L),
        ("store_id", L),
        ("quantity", I),
        ("order_date", D),
    ),
    "stores": _struct(("store_id", L), ("location_area_id", L), ("store_type_id", L)),
    "store_types": _struct(("store_type_id", L), ("store_type", S)),
    "location_areas": _struct(("location_area_id", L), ("area", S)),
    "oos_payloads": _struct(
        ("fetch_id", L),
        ("feed_date", D),
        ("page", I),
        ("fetched_at", T.TimestampType()),
        ("http_status", I),
        ("body", S),
    ),
}

# The eight database tables that are exported to bronze every day.
DATABASE_TABLES = [
    "shoppers",
    "products",
    "aisles",
    "departments",
    "order_lines",
    "stores",
    "store_types",
    "location_areas",
]

FEED_TABLE = "oos_payloads"


@dataclass(frozen=True)
class Field:
    """One declared warehouse column: SQL type name and, for text, its maximum length."""

    name: str
    sql_type: str
    length: int | None = None

    @property
    def ddl(self) -> str:
        if self.length is not None:
            return f"{self.name} VARCHAR({self.length})"
        return f"{self.name} {self.sql_type.upper()}"

    @property
    def spark_type(self) -> str:
        return "string" if self.length is not None else self.sql_type


@dataclass(frozen=True)
class TableSpec:
    """A declared warehouse table: ordered columns and the key its rows are bucketed by."""

    name: str
    fields: tuple[Field, ...]
    bucket_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def ddl_columns(self) -> str:
        return ", ".join(f.ddl for f in self.fields)


# Declared warehouse tables: column names, types and text lengths as the warehouse
# DDL states them (int, bigint, date, varchar(30) and varchar(130)).
DIM_CLIENTS_KEYED = TableSpec(
    "dim_clients_keyed",
    (Field("client_id", "int"), Field("fullname", "string", 30), Field("location_area_id", "int")),
    ("client_id",),
)
DIM_PRODUCTS_KEYED = TableSpec(
    "dim_products_keyed",
    (
        Field("product_id", "int"),
        Field("product_name", "string", 130),
        Field("aisle_id", "int"),
        Field("department_id", "int"),
    ),
    ("product_id",),
)
DIM_AISLES = TableSpec(
    "dim_aisles", (Field("aisle_id", "int"), Field("aisle", "string", 30)), ("aisle_id",)
)
DIM_DEPARTMENTS = TableSpec(
    "dim_departments",
    (Field("department_id", "int"), Field("department", "string", 30)),
    ("department_id",),
)
DIM_DATES = TableSpec(
    "dim_dates",
    (
        Field("time_id", "bigint"),
        Field("action_date", "date"),
        Field("action_week", "int"),
        Field("action_month", "int"),
        Field("action_year", "int"),
        Field("action_weekday", "int"),
    ),
    ("time_id",),
)
ORDERS_FACT = TableSpec(
    "orders_fact",
    (
        Field("order_id", "int"),
        Field("product_id", "int"),
        Field("client_id", "int"),
        Field("store_id", "int"),
        Field("quantity", "int"),
        Field("time_id", "bigint"),
    ),
    ("product_id",),
)

DECLARED_TABLES = [
    DIM_CLIENTS_KEYED,
    DIM_PRODUCTS_KEYED,
    DIM_AISLES,
    DIM_DEPARTMENTS,
    DIM_DATES,
    ORDERS_FACT,
]
