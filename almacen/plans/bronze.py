"""Raw extract to bronze: the seven cleaning jobs.

Each builder takes the raw DataFrame (read with its declared schema) and returns the cleaned
table. All are narrow projections with no shuffle, plus a union with literal member rows, so
they scale with the input split by split. Repeated input rows are kept: cleaning never drops
a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.functions.columns import (
    date_key,
    decimal_comma,
    display_name,
    flag_to_boolean,
    lenient_date,
    lenient_int,
    line_total,
    recode_values,
)
from almacen.operators.conform import add_unknown_members, derive_columns, fill_defaults, project_rename

# Unknown-member rows: -1 when the key was not supplied, -2 when it named nothing.
CATEGORY_MEMBERS = [(-1, "Categoria No Informada"), (-2, "Categoria No Encontrada")]
SUBCATEGORY_MEMBERS = [(-1, -1, "SubCategoria No Informada"), (-2, -2, "SubCategoria No Encontrada")]
PERSON_MEMBERS = [(-1, "", "Persona No Informada"), (-2, "", "Persona No Encontrada")]
CUSTOMER_MEMBERS = [(-1, -1, -1), (-2, -2, -2)]

# Defaults that replace missing product attributes.
NO_SIZE = "Sin Tamaño"
NO_CLASS = "Sin Clase"
NO_STYLE = "Sin Estilo"
NO_COLOR = "Sin Color"


PRODUCT_MEMBERS = [
    (-1, "Producto No Informado ", "0", Decimal("0.00"), NO_SIZE, Decimal("0.00"), NO_CLASS, NO_STYLE, -1, NO_COLOR, False),
    (-2, "Producto No Encontrado", "0", Decimal("0.00"), NO_SIZE, Decimal("0.00"), NO_CLASS, NO_STYLE, -2, NO_COLOR, False),
]


def bronze_category(raw: DataFrame, members: bool = True) -> DataFrame:
    """Category key as an integer and the name unchanged, plus the two unknown members."""
    typed = raw.withColumn("product_category_id", lenient_int("product_category_id"))
    cleaned = project_rename(typed, {"product_category_id": "category_id", "name": "category_name"})
    return add_unknown_members(raw.sparkSession, cleaned, CATEGORY_MEMBERS) if members else cleaned


def bronze_subcategory(raw: DataFrame, members: bool = True) -> DataFrame:
    """Subcategory and category keys as integers (a missing or unreadable category key
    becomes -1, an unknown one stays), the name unchanged, plus the two unknown members."""
    typed = raw.withColumns(
        {
            "product_subcategory_id": lenient_int("product_subcategory_id"),
            "product_category_id": lenient_int("product_category_id"),
        }
    )
    cleaned = project_rename(
        typed,
        {
            "product_subcategory_id": "subcategory_id",
            "product_category_id": "category_id",
            "name": "subcategory_name",
        },
    )
    cleaned = fill_defaults(cleaned, {"category_id": -1})
    return add_unknown_members(raw.sparkSession, cleaned, SUBCATEGORY_MEMBERS) if members else cleaned


def bronze_product(raw: DataFrame, members: bool = True) -> DataFrame:
    """Ten product fields with defaults filled, colours recoded and the production flag
    derived; name and list price keep their nulls. Plus the two unknown members."""
    typed = raw.withColumns(
        {
            "product_subcategory_id": lenient_int("product_subcategory_id"),
            "color": recode_values(F.col("color")),
        }
    )
    kept = project_rename(
        typed,
        {
            "product_id": "product_id",
            "name": "product_name",
            "make_flag": "make_flag",
            "list_price": "list_price",
            "size": "size",
            "weight": "weight",
            "class": "product_class",
            "style": "style",
            "product_subcategory_id": "subcategory_id",
            "color": "color",
        },
    )
    filled = fill_defaults(
        kept,
        {
            "size": NO_SIZE,
            "weight": 0,
            "product_class": NO_CLASS,
            "style": NO_STYLE,
            "subcategory_id": -1,
            "color": NO_COLOR,
        },
    )
    cleaned = derive_columns(filled, {"in_production": flag_to_boolean("make_flag")})
    return add_unknown_members(raw.sparkSession, cleaned, PRODUCT_MEMBERS) if members else cleaned


def bronze_person(raw: DataFrame, members: bool = True) -> DataFrame:
    """Person key, type and display name (suffix unused), plus the two unknown members."""
    named = raw.withColumn(
        "full_name", display_name("title", "first_name", "middle_name", "last_name")
    )
    cleaned = project_rename(
        named, {"business_entity_id": "person_id", "person_type": "person_type", "full_name": "full_name"}
    )
    return add_unknown_members(raw.sparkSession, cleaned, PERSON_MEMBERS) if members else cleaned


def bronze_customer(raw: DataFrame, members: bool = True) -> DataFrame:
    """Customer, person and territory keys; a missing or malformed person key and a missing
    territory become -1, a person key naming no person stays. Plus the two unknown members."""
    typed = raw.withColumn("person_id", lenient_int("person_id"))
    kept = project_rename(
        typed, {"customer_id": "customer_id", "person_id": "person_id", "territory_id": "territory_id"}
    )
    cleaned = fill_defaults(kept, {"person_id": -1, "territory_id": -1})
    return add_unknown_members(raw.sparkSession, cleaned, CUSTOMER_MEMBERS) if members else cleaned


def bronze_order_header(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order headers with order, due and ship dates as ``yyyymmdd`` keys (null when the text
    gives no date) and missing customer and territory keys sent to -1. Columns named in ``keep``
    stay as they are."""
    keyed = raw.withColumns(
        {
            "order_date_key": date_key(lenient_date("order_date")),
            "due_date_key": date_key(lenient_date("due_date")),
            "ship_date_key": date_key(lenient_date("ship_date")),
        }
    )
    kept = project_rename(
        keyed,
        {
            "sales_order_id": "order_id",
            "status": "status",
            "customer_id": "customer_id",
            "territory_id": "territory_id",
            "ship_method_id": "ship_method_id",
            "order_date_key": "order_date_key",
            "due_date_key": "due_date_key",
            "ship_date_key": "ship_date_key",
            **{column: column for column in keep},
        },
    )
    return fill_defaults(kept, {"customer_id": -1, "territory_id": -1})


def bronze_order_line(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order lines with the decimal-comma price parsed (rounded half up to 3 places, null when
    unreadable or 100,000 or more) and the gross line total; the discount text is carried
    unparsed and missing products go to -1. Columns named in ``keep`` stay as they are."""
    priced = raw.withColumn("unit_price", decimal_comma("unit_price", 8, 3))
    priced = derive_columns(
        priced,
        {
            "line_total": line_total("unit_price", "order_qty"),
            "modified_date": F.to_date("modified_date"),
        },
    )
    kept = project_rename(
        priced,
        {
            "sales_order_id": "order_id",
            "sales_order_detail_id": "order_line_id",
            "order_qty": "quantity",
            "product_id": "product_id",
            "unit_price": "unit_price",
            "line_total": "line_total",
            "unit_price_discount": "unit_discount",
            "modified_date": "modified_date",
            **{column: column for column in keep},
        },
    )
    return fill_defaults(kept, {"product_id": -1})
