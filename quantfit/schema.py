"""Column names, roles and schemas of the listing data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 66 fields of a raw dealer export record, in file order.
RAW_FIELDS = (
    "vin back_legroom bed bed_height bed_length body_type cabin city city_fuel_economy "
    "combine_fuel_economy daysonmarket dealer_zip description engine_cylinders engine_displacement "
    "engine_type exterior_color fleet frame_damaged franchise_dealer franchise_make front_legroom "
    "fuel_tank_volume fuel_type has_accidents height highway_fuel_economy horsepower interior_color isCab "
    "is_certified is_cpo is_new is_oemcpo latitude length listed_date listing_color listing_id longitude "
    "main_picture_url major_options make_name maximum_seating mileage model_name owner_count power price "
    "salvage savings_amount seller_rating sp_id sp_name theft_title torque transmission "
    "transmission_display trimId trim_name vehicle_damage_category wheel_system wheel_system_display "
    "wheelbase width year"
).split()

# The 18 raw fields the clean table does not keep.
DROPPED_FIELDS = (
    "bed bed_height bed_length cabin combine_fuel_economy description fleet frame_damaged "
    "franchise_make is_certified is_cpo is_new is_oemcpo main_picture_url salvage theft_title "
    "vehicle_damage_category wheel_system_display"
).split()

# The clean listing table: 48 columns in order, with their types.
LISTING_COLUMNS = (
    ("vin", "string"), ("back_legroom", "double"), ("body_type", "string"), ("city", "string"),
    ("city_fuel_economy", "double"), ("daysonmarket", "double"), ("dealer_zip", "double"),
    ("engine_cylinders", "string"), ("engine_displacement", "double"), ("engine_type", "string"),
    ("exterior_color", "string"), ("franchise_dealer", "string"), ("front_legroom", "double"),
    ("fuel_tank_volume", "double"), ("fuel_type", "string"), ("has_accidents", "string"),
    ("height", "double"), ("highway_fuel_economy", "double"), ("horsepower", "double"),
    ("interior_color", "string"), ("isCab", "string"), ("latitude", "double"), ("length", "double"),
    ("listed_date", "double"), ("listing_color", "string"), ("listing_id", "string"),
    ("longitude", "double"), ("major_options", "string"), ("make_name", "string"),
    ("maximum_seating", "double"), ("mileage", "double"), ("model_name", "string"),
    ("owner_count", "double"), ("power", "double"), ("price", "double"), ("savings_amount", "double"),
    ("seller_rating", "double"), ("sp_id", "string"), ("sp_name", "string"), ("torque", "double"),
    ("transmission", "string"), ("transmission_display", "string"), ("trimId", "string"),
    ("trim_name", "string"), ("wheel_system", "string"), ("wheelbase", "double"), ("width", "double"),
    ("year", "double"),
)

KEPT_FIELDS = tuple(name for name, _ in LISTING_COLUMNS)

_SPARK_TYPES = {"string": T.StringType(), "double": T.DoubleType()}

LISTINGS_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in LISTING_COLUMNS]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("archive", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Model roles of the listing fit.
RESPONSE = "price"

NUMERIC_PREDICTORS = (
    "back_legroom", "city_fuel_economy", "daysonmarket", "engine_displacement", "front_legroom",
    "fuel_tank_volume", "height", "highway_fuel_economy", "horsepower", "length", "mileage",
    "seller_rating", "wheelbase", "width", "year",
)

CATEGORICAL_PREDICTORS = (
    "body_type", "engine_cylinders", "exterior_color", "franchise_dealer", "fuel_type",
    "has_accidents", "interior_color", "isCab", "make_name", "maximum_seating", "owner_count",
    "transmission_display", "wheel_system",
)

# Cumulative-share threshold for keeping a level; exterior colour has a long tail.
DEFAULT_KEEP_TOP = 0.5
KEEP_TOP = {"exterior_color": 0.3}

# A level is also kept when it holds at least this share of the rows.
MIN_LEVEL_SHARE = 0.1

OTHER_LEVEL = "000_OTHERS"

TAUS_SWEEP = (0.1, 0.25, 0.5, 0.75, 0.9)


def keep_top_for(column: str) -> float:
    return KEEP_TOP.get(column, DEFAULT_KEEP_TOP)
