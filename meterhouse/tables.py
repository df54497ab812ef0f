"""Warehouse table names, in ``layer.table`` format."""

RAW_TRIPS = "raw.trips"
RAW_ZONES = "raw.taxi_zones"
RAW_PAYMENT_TYPES = "raw.payment_types"
RAW_RATE_CODES = "raw.rate_codes"

ACCEPTED_RECORDS = "landing.accepted_records"
REJECTED_RECORDS = "landing.refused_records"
FILE_VALIDATION_RESULTS = "landing.file_verdicts"
HELD_FILES = "landing.held_files"
LOADED_FILES = "landing.loaded_files"
DEFERRED_RECORDS = "landing.deferred_records"
QUARANTINE = "landing.quarantine"

ZONES = "lookups.zones"
REJECTED_ZONE_LINES = "lookups.refused_zone_lines"
PAYMENT_TYPES = "lookups.payment_types"
RATE_CODES = "lookups.rate_codes"

STAGED_TRIPS = "staging.trips"
STAGED_ZONES = "staging.zones"
STAGED_PAYMENT_TYPES = "staging.payment_types"
STAGED_RATE_CODES = "staging.rate_codes"

CLEANSED = "intermediate.cleansed"
DEDUPED = "intermediate.deduped"
ENRICHED = "intermediate.enriched"
DAILY_SUMS = "intermediate.daily_sums"

DIM_ZONE = "marts.dim_zone"
DIM_DATE = "marts.dim_date"
TRIP_FACT = "marts.trip_fact"
TRIPS_BY_TIME = "marts.trips_by_time"
REVENUE_BY_PICKUP_ZONE = "marts.revenue_by_pickup_zone"
PAYMENT_TYPE_BEHAVIOR = "marts.payment_type_behavior"
TIP_RATE_BY_TIME = "marts.tip_rate_by_time"
FILTER_TOTALS = "marts.filter_totals"

DASHBOARD_MARTS = (
    TRIPS_BY_TIME,
    REVENUE_BY_PICKUP_ZONE,
    PAYMENT_TYPE_BEHAVIOR,
    TIP_RATE_BY_TIME,
)

LIVE_FACT = "live.trip_fact"
LIVE_DAILY_SUMS = "live.daily_sums"
LIVE_TRIPS_BY_TIME = "live.trips_by_time"

FINDINGS = "quality.findings"
OFFENDING_TRIPS = "quality.offending_trips"
QUALITY_REPORT = "quality.report"
TRIP_SAMPLE = "quality.trip_sample"

TRIP_HISTORY = "audit.trip_history"

LOADED_KEY_FILTER = "summaries.loaded_keys"
DAILY_SKETCHES = "summaries.daily_sketches"
TRIP_NORMS = "summaries.trip_norms"

SEEN_RIDES = "streams.seen_rides"
HOURLY_VOLUME = "streams.hourly_volume"
ZONE_PICKUPS = "streams.zone_pickups"
OUTAGE_SESSIONS = "streams.outage_sessions"
ZERO_TIP_ALERTS = "streams.zero_tip_alerts"
SEEN_ORIGINALS = "streams.seen_originals"
SEEN_RESENDS = "streams.seen_resends"
RESEND_PAIRS = "streams.resend_pairs"
ZONE_REVENUE = "streams.zone_revenue"


def short_name(name: str) -> str:
    """Return the table name without its layer prefix."""
    return name.rpartition(".")[2]
