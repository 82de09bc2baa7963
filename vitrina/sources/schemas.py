"""Declared schemas of the shop tables and request logs.

Money is DECIMAL(18,2), exchange rates DECIMAL(18,6), times TIMESTAMP_NTZ
(stored without a zone and used as stored), integer keys BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCTOS = _struct(
    ("id", L), ("sku", S), ("marca", S), ("modelo", S), ("almacenamiento_gb", I),
    ("color", S), ("imei_1", S), ("imei_2", S), ("bateria_salud", I),
    ("bateria_ciclos", I), ("estado", S), ("origen", S), ("costo", MONEY),
    ("precio_lista", MONEY), ("proveedor_id", L), ("garantia_meses", I),
    ("notas", S), ("status_stock", S), ("created_at", TS), ("updated_at", TS),
)

PRODUCTOS_IMAGENES = _struct(
    ("id", L), ("producto_id", L), ("url", S), ("es_principal", I), ("orden", I),
)

VENTAS = _struct(
    ("id", L), ("cliente_id", L), ("usuario_id", L), ("subtotal", MONEY),
    ("descuento", MONEY), ("impuestos", MONEY), ("total", MONEY),
    ("comprador_snapshot", S), ("fecha_venta", TS), ("created_at", TS),
    ("updated_at", TS),
)

VENTA_ITEMS = _struct(("id", L), ("venta_id", L), ("producto_id", L), ("precio_unit", MONEY))

PAGOS = _struct(
    ("venta_id", L), ("monto", MONEY), ("metodo", S), ("referencia", S), ("fecha_pago", TS),
)

INVENTARIO_MOVIMIENTOS = _struct(
    ("id", L), ("producto_id", L), ("tipo", S), ("cantidad", I), ("costo_unit", MONEY),
    ("usuario_id", L), ("referencia", S), ("venta_id", L), ("notas", S), ("fecha", TS),
)

CLIENTES = _struct(
    ("id", L), ("nombre", S), ("apellido", S), ("dni_cuit", S), ("telefono", S),
    ("email", S), ("direccion", S), ("ciudad", S), ("codigo_postal", S), ("pais", S),
    ("created_at", TS),
)

USUARIOS = _struct(
    ("id", L), ("nombre", S), ("apellido", S), ("correo", S), ("rol", S),
    ("username", S), ("verificado", I), ("token_verificacion", S),
)

PROVEEDORES = _struct(
    ("id", L), ("razon_social", S), ("cuit", S), ("telefono", S), ("email", S),
    ("direccion", S), ("notas", S),
)

HISTORIAL = _struct(
    ("usuario_id", L), ("accion", S), ("producto_id", L), ("detalles", S), ("created_at", TS),
)

UPLOAD = T.StructType([
    T.StructField("slot", I, True), T.StructField("name", S, True), T.StructField("error", I, True),
])

WRITE_REQUESTS = _struct(
    ("request_id", L), ("request_ts", TS), ("received_at", TS), ("usuario_id", L),
    ("metodo", S), ("endpoint", S), ("query_string", S), ("content_type", S), ("body", S),
    ("uploads", T.ArrayType(UPLOAD, True)),
)

READ_REQUESTS = _struct(
    ("request_id", L), ("request_ts", TS), ("usuario_id", L), ("endpoint", S), ("query_string", S),
)

QUOTE_POLLS = _struct(
    ("poll_id", L), ("poll_ts", TS), ("oficial_status", I), ("oficial_body", S),
    ("blue_status", I), ("blue_body", S), ("fallback_status", I), ("fallback_body", S),
)

QUOTES = _struct(
    ("poll_id", L), ("updated_at", TS), ("source", S), ("oficial_compra", RATE),
    ("oficial_venta", RATE), ("blue_compra", RATE), ("blue_venta", RATE),
)

TABLES = {
    "productos": PRODUCTOS,
    "productos_imagenes": PRODUCTOS_IMAGENES,
    "ventas": VENTAS,
    "venta_items": VENTA_ITEMS,
    "pagos": PAGOS,
    "inventario_movimientos": INVENTARIO_MOVIMIENTOS,
    "clientes": CLIENTES,
    "usuarios": USUARIOS,
    "proveedores": PROVEEDORES,
    "historial": HISTORIAL,
    "write_requests": WRITE_REQUESTS,
    "read_requests": READ_REQUESTS,
    "quote_polls": QUOTE_POLLS,
}
