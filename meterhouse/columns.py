"""Trip column names in the raw vendor schema and the staged schema."""

# Money columns of a raw record, in table order.
RAW_MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
RAW_CHARGE_COLUMNS = tuple(name for name in RAW_MONEY_COLUMNS if name != "total_amount")

# Raw name to staged name, in table order.
RAW_TO_STAGED = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance_miles",
    "ratecodeid": "rate_code_id",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "payment_type": "payment_type",
    **{name: f"{name}_usd" for name in RAW_MONEY_COLUMNS},
    "filename": "source_filename",
}
STAGED_TO_RAW = {staged: raw for raw, staged in RAW_TO_STAGED.items()}
STAGED_COLUMNS = tuple(RAW_TO_STAGED.values())

TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")

# Records have no ID, so these columns form a trip's natural key, compared with null-safe equality.
TRIP_KEY = ("vendor_id", *TIME_COLUMNS, *ROUTE_COLUMNS)

# TRIP_KEY reordered for sorting. Spark sorts by a prefix of the first column and compares full rows only on ties,
# so the most selective column comes first.
TRIP_SORT_KEY = (*TIME_COLUMNS, *ROUTE_COLUMNS, "vendor_id")
