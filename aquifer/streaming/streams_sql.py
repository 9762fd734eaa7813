"""Reference SQL (DuckDB dialect) for the streams: once every file has landed, each equals its batch job."""

from aquifer.operators.health_sql import CYCLE_HEALTH_SQL
from aquifer.plans.replay_sql import REPLAY_FINAL_HOURS_SQL
from aquifer.sources.responses_sql import VALID_RESPONSES_SQL

STREAM_RESPONSE_VALIDATION_SQL = VALID_RESPONSES_SQL
STREAM_CYCLE_HEALTH_SQL = CYCLE_HEALTH_SQL
STREAM_FINAL_READINGS_SQL = REPLAY_FINAL_HOURS_SQL
