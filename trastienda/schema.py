"""Central schema definitions for the shop's five tables.

These definitions drive JSON reading, CSV staging, type conversion, validation, duplicate detection, the orphan
audit and database DDL. Names and labels are Spanish because the shop's API and dashboards use them.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"

DELIVERED = "Entregado"
CANCELLED = "Cancelado"

# User columns that can be extracted from a support call.
PROFILE_FIELDS = ("nombre", "apellido", "email", "telefono", "ciudad", "edad", "genero")


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and its constraints.

    Attributes:
        type: Spark SQL type name.
        max_length: Maximum string length in code points, excluding trailing spaces.
        check: SQL check constraint without its left operand, such as ``>= 0``.
        default: SQL literal used when a record omits the column entirely.
        parent: Table referenced by this foreign key. Its primary key has the same name as this column.
        rounded: For integer columns, whether fractional values are rounded instead of truncated.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    check: str | None = None
    default: str | None = None
    unique: bool = False
    parent: str | None = None
    rounded: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first column is the primary key.

    Attributes:
        orphans_expected: Whether orphan rows are expected, such as orders for users who were never loaded.
            If so, they are filtered out before any other validation. Otherwise a missing parent is a foreign key
            violation, which applies only to rows that would have been inserted.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    orphans_expected: bool = False

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def unique_keys(self) -> list[str]:
        return [self.key, *(column.name for column in self.columns if column.unique)]

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    @property
    def text_schema(self) -> str:
        """The schema before type conversion, with every column as a string."""
        return ", ".join(f"{name} string" for name in self.names)


CATEGORIES = TableSpec(
    "categorias",
    (
        ColumnSpec("categoria_id", "bigint", required=True),
        ColumnSpec("nombre", "string", required=True, max_length=100, unique=True),
        ColumnSpec("descripcion", "string", max_length=100),
        ColumnSpec("activa", "boolean", required=True, default="true"),
    ),
)

PRODUCTS = TableSpec(
    "productos",
    (
        ColumnSpec("producto_id", "bigint", required=True),
        ColumnSpec("nombre", "string", required=True, max_length=150),
        ColumnSpec("categoria_id", "bigint", required=True, parent="categorias"),
        ColumnSpec("proveedor_id", "bigint", required=True),
        ColumnSpec("precio", MONEY, required=True, check=">= 0"),
        ColumnSpec("costo", MONEY, required=True, check=">= 0"),
        ColumnSpec("descripcion", "string", max_length=100),
        ColumnSpec("activo", "boolean", required=True, default="true"),
    ),
)

USERS = TableSpec(
    "usuarios",
    (
        ColumnSpec("usuario_id", "bigint", required=True),
        ColumnSpec("nombre", "string", required=True, max_length=100),
        ColumnSpec("apellido", "string", required=True, max_length=100),
        ColumnSpec("email", "string", required=True, max_length=150, unique=True),
        ColumnSpec("telefono", "string", max_length=20),
        ColumnSpec("fecha_registro", "date", required=True),
        ColumnSpec("pais", "string", max_length=60),
        ColumnSpec("ciudad", "string", max_length=100),
        ColumnSpec("edad", "int", check="BETWEEN 0 AND 120", rounded=True),
        ColumnSpec("genero", "string", max_length=20),
        ColumnSpec(
            "estado_cuenta", "string", required=True, max_length=20, default="'Activo'"
        ),
    ),
)

ORDERS = TableSpec(
    "pedidos",
    (
        ColumnSpec("pedido_id", "bigint", required=True),
        ColumnSpec("usuario_id", "bigint", required=True, parent="usuarios"),
        ColumnSpec("fecha_pedido", "date", required=True),
        ColumnSpec("estado", "string", required=True, max_length=50),
        ColumnSpec("subtotal", MONEY, required=True),
        ColumnSpec("descuento", MONEY, required=True, default="0"),
        ColumnSpec("costo_envio", MONEY, required=True, default="0"),
        ColumnSpec("total", MONEY, required=True),
        ColumnSpec("direccion_envio_id", "bigint"),
        ColumnSpec("sucursal_id", "bigint"),
        ColumnSpec("cupon_id", "bigint"),
        ColumnSpec("notas", "string"),
    ),
    orphans_expected=True,
)

LINES = TableSpec(
    "detalle_pedido",
    (
        ColumnSpec("detalle_id", "bigint", required=True),
        ColumnSpec("pedido_id", "bigint", required=True, parent="pedidos"),
        ColumnSpec("producto_id", "bigint", required=True, parent="productos"),
        ColumnSpec("cantidad", "int", required=True, check="> 0"),
        ColumnSpec("precio_unitario", MONEY, required=True, check=">= 0"),
        ColumnSpec("descuento_porcentaje", "decimal(5,2)", required=True, default="0"),
        ColumnSpec("subtotal", MONEY, required=True),
    ),
    orphans_expected=True,
)

# In load order: every table comes after its parents.
TABLES = (CATEGORIES, PRODUCTS, USERS, ORDERS, LINES)
TABLES_BY_NAME = {table.name: table for table in TABLES}
