"""Fixed vocabulary of the vehicle-decoder data: attribute mapping, silver and
typed layouts, text limits and the segments the body-class report leaves out."""

from __future__ import annotations

# Marker that precedes the VIN in a response's SearchCriteria, and the number of
# VIN characters that identify a vehicle configuration.
VIN_MARKER = "VIN:"
VIN_KEY_LENGTH = 11

# Characters Python's str.strip() removes: ASCII controls \t \n \v \f \r and
# \x1c-\x1f, space, next line, no-break space, ogham space, en quad through hair
# space, line and paragraph separators, narrow no-break, medium math and
# ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Decoder attribute (Results[].Variable) -> (silver column, entry field read).
# The two ids are read from ValueId, everything else from Value.
ATTRIBUTES: dict[str, tuple[str, str]] = {
    "Manufacturer Name": ("Manufacturer_Name", "value"),
    "Make": ("Make", "value"),
    "Model": ("Model", "value"),
    "Model Year": ("Model_Year", "value"),
    "Trim": ("TRIM", "value"),
    "Vehicle Type": ("Vehicle_Type_Id", "value_id"),
    "Body Class": ("Body_Class_Id", "value_id"),
    "Base Price ($)": ("Base_Price", "value"),
    "NCSA Make": ("NCSA_Make", "value"),
    "NCSA Model": ("NCSA_Model", "value"),
}

KEY_COLUMN = "Sent_VIN"
SILVER_COLUMNS: list[str] = [KEY_COLUMN] + [c for c, _ in ATTRIBUTES.values()]

# Silver column -> typed vehicles column and its type.
VEHICLE_COLUMNS: list[tuple[str, str, str]] = [
    ("Sent_VIN", "sent_vin", "string"),
    ("Manufacturer_Name", "manufacturer_name", "string"),
    ("Make", "make", "string"),
    ("Model", "model", "string"),
    ("Model_Year", "model_year", "int"),
    ("TRIM", "trim", "string"),
    ("Vehicle_Type_Id", "vehicle_type_id", "int"),
    ("Body_Class_Id", "body_class_id", "int"),
    ("Base_Price", "base_price", "double"),
    ("NCSA_Make", "ncsa_make", "string"),
    ("NCSA_Model", "ncsa_model", "string"),
]
VEHICLE_NAMES: list[str] = [t for _, t, _ in VEHICLE_COLUMNS]
INT_COLUMNS = ["model_year", "vehicle_type_id", "body_class_id"]
DOUBLE_COLUMNS = ["base_price"]

VEHICLES_DDL = ", ".join(f"{t} {ty}" for _, t, ty in VEHICLE_COLUMNS)

# Character limits of the typed vehicles table's text columns.
TEXT_LIMITS: dict[str, int] = {
    "sent_vin": 20,
    "manufacturer_name": 100,
    "make": 50,
    "model": 100,
    "trim": 100,
    "ncsa_make": 50,
    "ncsa_model": 100,
}

# The same for the lookup's text columns.
LOOKUP_TEXT_LIMITS: dict[str, int] = {
    "vehicle_type": 100,
    "body_class": 100,
    "lx_bodyclass_lvl1": 50,
    "lx_bodyclass_lvl2": 50,
}

# Raw lookup CSV header -> typed lookup column.
LOOKUP_HEADER: dict[str, str] = {
    "Vehicle_Type_ID": "vehicle_type_id",
    "Vehicle_Type": "vehicle_type",
    "Body_Class_ID": "body_class_id",
    "Body_Class": "body_class",
    "LX_BodyClass_lvl1": "lx_bodyclass_lvl1",
    "LX_BodyClass_lvl2": "lx_bodyclass_lvl2",
    "Incomplete_Chassis": "incomplete_chassis",
}
LOOKUP_KEYS = ["vehicle_type_id", "body_class_id"]

# Segments the body-class report leaves out: whole level-1 segments, and
# (level 1, level 2) pairs where a null level 2 also matches.
EXCLUDED_LEVEL1 = ("MOTORCYCLE", "BUS")
EXCLUDED_PAIRS = (("PASSENGER CAR", "CONVERTIBLE"),)

TOP_MODELS_K = 10
TOP_MAKES_K = 5
PREVIEW_ROWS = 5

# Relative standard deviation for the approximate distinct counts.  HyperLogLog++
# at 1% RSD keeps 5% relative error at about five standard deviations.
APPROX_RSD = 0.01
