"""Fixed settings shared by the operators: zone, supplier limits and metric names."""

# Local zone of the supplier's days and of every "local date" in the library.
LOCAL_ZONE = "Europe/London"

# The supplier serves hourly readings for the last 7 local days only.
HOURLY_AVAILABILITY_DAYS = 7

# A chunk starting before the horizon is trusted only with at least days * 24 - 3 lines.
CLIPPED_WINDOW_SLACK_HOURS = 3

# Standing charges are quoted per year and spread over 365 days, leap years included.
DAYS_PER_YEAR = 365

# Default prefix of every published metric name.
METRIC_PREFIX = "water_"

# Metric names after the prefix: three hourly series, four tariff gauges, one balance gauge.
READING_METRIC = "meter_reading_litres_total"
USAGE_METRIC = "hourly_usage_litres"
COST_METRIC = "hourly_volumetric_cost_gbp"
TARIFF_CLEAN_RATE_METRIC = "tariff_clean_water_rate_gbp_per_m3"
TARIFF_WASTE_RATE_METRIC = "tariff_wastewater_rate_gbp_per_m3"
TARIFF_WATER_STANDING_METRIC = "tariff_water_standing_charge_gbp_per_day"
TARIFF_WASTE_STANDING_METRIC = "tariff_wastewater_standing_charge_gbp_per_day"
BALANCE_METRIC = "account_current_balance_gbp"

# Collector self-metrics after the prefix, with their kind.
SELF_METRICS = [
    ("exporter_up", "gauge"),
    ("exporter_last_success_timestamp_seconds", "gauge"),
    ("exporter_last_run_timestamp_seconds", "gauge"),
    ("exporter_last_pushed_hour_timestamp_seconds", "gauge"),
    ("exporter_last_new_data_push_timestamp_seconds", "gauge"),
    ("exporter_last_pushed_reading_litres", "gauge"),
    ("exporter_samples_pushed_total", "counter"),
    ("exporter_push_errors_total", "counter"),
]

# Poll interval of a collector, in seconds.
POLL_INTERVAL_S = 3600
