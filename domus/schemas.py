"""Table schemas, column lists and fixed values of the listings data model.

The stored tables keep their Spanish column names, the interface
shared with existing databases and files:

* ``viviendas``: listings, current state, one row per ``id_vivienda``.
* ``historico_precios``: append-only price log; each row holds the new price.
* ``usuarios``: users and their e-mail consent.
* ``viviendas_favoritas``: user-to-listing favourites; pairs may repeat.

A row is *active* when ``fecha_baja`` is null.
"""

from __future__ import annotations

from pyspark.sql import types as T

LISTINGS = "viviendas"
HISTORY = "historico_precios"
USERS = "usuarios"
FAVORITES = "viviendas_favoritas"
RAW_LISTINGS = "raw_listings"
LISTING_MESSAGES = "listing_messages"
PRICE_EVENTS = "price_events"
API_CALLS = "api_calls"

_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "STRING": T.StringType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _struct(*pairs: tuple[str, str]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in pairs])


_AUDIT = (
    ("fecha_creacion", "TIMESTAMP_NTZ"),
    ("fecha_modificacion", "TIMESTAMP_NTZ"),
    ("fecha_baja", "TIMESTAMP_NTZ"),
)

LISTINGS_SCHEMA = _struct(
    ("id_vivienda", "BIGINT"), ("direccion", "STRING"), ("vecindario", "STRING"),
    ("n_dormitorios", "INT"), ("n_banos", "INT"), ("tamano", "INT"),
    ("hay_jardin", "BOOLEAN"), ("hay_garaje", "BOOLEAN"), ("n_plantas", "INT"),
    ("tipo_vivienda", "STRING"), ("tipo_calefaccion", "STRING"), ("tipo_hay_terraza", "STRING"),
    ("tipo_decorado", "STRING"), ("tipo_vistas", "STRING"), ("tipo_materiales", "STRING"),
    ("estado_vivienda", "STRING"), ("precio_pounds", "DOUBLE"), *_AUDIT,
    ("ano_construccion", "INT"), ("precio_metro_cuadrado", "DOUBLE"), ("code_vivienda", "STRING"),
)
HISTORY_SCHEMA = _struct(
    ("id_precio", "BIGINT"), ("id_vivienda", "BIGINT"), ("precio_pounds", "DOUBLE"), *_AUDIT,
    ("code_vivienda", "STRING"),
)
USERS_SCHEMA = _struct(
    ("id_usuario", "BIGINT"), ("nombre", "STRING"), ("apellido1", "STRING"),
    ("apellido2", "STRING"), ("email", "STRING"), ("recibir_emails", "BOOLEAN"), *_AUDIT,
)
FAVORITES_SCHEMA = _struct(
    ("id_favorita", "BIGINT"), ("id_usuario", "BIGINT"), ("id_vivienda", "BIGINT"), *_AUDIT,
    ("code_vivienda", "STRING"),
)

LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
USER_COLUMNS = [f.name for f in USERS_SCHEMA.fields]
FAVORITE_COLUMNS = [f.name for f in FAVORITES_SCHEMA.fields]

AUDIT_COLUMNS = ["fecha_creacion", "fecha_modificacion", "fecha_baja"]

# The 19 columns a listing read returns: everything but the code and the audit times.
PUBLIC_LISTING_COLUMNS = [
    c for c in LISTING_COLUMNS if c not in AUDIT_COLUMNS and c != "code_vivienda"
]

# Landed listing files: the header of each CSV file, in file order.
RAW_FILE_COLUMNS = [
    "address", "neighborhood", "bedrooms", "bathrooms", "square_meters", "building_age",
    "garden", "garage", "floors", "property_type", "heating_type", "balcony",
    "interior_style", "view_type", "materials", "building_status", "price_gbp",
    "code_vivienda",
]
# Lineage columns added by the landing scan.
RAW_LINEAGE_COLUMNS = ["load_date", "file_name", "line_no"]
RAW_FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FILE_COLUMNS])

# Header of a landed file → stored column name, for the text columns kept as they are.
TEXT_RENAMES = {
    "address": "direccion",
    "neighborhood": "vecindario",
    "property_type": "tipo_vivienda",
    "heating_type": "tipo_calefaccion",
    "balcony": "tipo_hay_terraza",
    "interior_style": "tipo_decorado",
    "view_type": "tipo_vistas",
    "materials": "tipo_materiales",
    "building_status": "estado_vivienda",
}
# Header → stored column name, for the counts read as integers.
INT_RENAMES = {
    "bedrooms": "n_dormitorios",
    "bathrooms": "n_banos",
    "square_meters": "tamano",
    "floors": "n_plantas",
}
# Header → stored column name, for the Yes/No flags.
FLAG_RENAMES = {"garden": "hay_jardin", "garage": "hay_garaje"}

# The 19 columns of a cleaned listing, in table order (no id and no audit times).
CLEAN_COLUMNS = [
    c for c in LISTING_COLUMNS if c not in AUDIT_COLUMNS and c != "id_vivienda"
]
# A cleaned landed line: its source file and line, then the 19 cleaned columns.
CLEAN_LINE_COLUMNS = ["file_name", "line_no"] + CLEAN_COLUMNS

CATEGORY_COLUMNS = [
    "vecindario", "tipo_vivienda", "tipo_calefaccion", "tipo_hay_terraza", "tipo_decorado",
    "tipo_vistas", "tipo_materiales", "estado_vivienda",
]
NUMERIC_COLUMNS = [
    "n_dormitorios", "n_banos", "tamano", "n_plantas", "precio_pounds", "ano_construccion",
    "precio_metro_cuadrado",
]

# The five user fields that the users API sets, in declared order.
USER_FIELDS = ["nombre", "apellido1", "apellido2", "email", "recibir_emails"]

# Year from which the building age is subtracted to give the year built.
REFERENCE_YEAR = 2025
# The fixed clock of batch runs: every insert and update of one run carries it.
DEFAULT_NOW = "2025-01-15 12:00:00"
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
