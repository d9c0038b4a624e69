"""Default run parameters of the jobs.

Jobs never read the clock: the run time ``as_of`` and every threshold are
parameters.  The defaults below describe the bundled sample warehouse, whose
traffic ends on 2024-04-30; pass your own values for a real run.
"""

DEFAULT_AS_OF = "2024-05-01T00:00:00Z"
PREVIOUS_VERSION_AS_OF = "2024-04-01T00:00:00Z"
RETENTION_DAYS = 90
LOOKBACK_HOURS = 24
SEED = 42
TEST_FRACTION = 0.2
UNKNOWN_LABEL = "unknown"
DATA_VERSION = "v20240501-000000"
PARENT_RUN = "train-20240501-000000"
ENDPOINT = "ticket-router-endpoint"
MODEL_NAME = "ticket-router"
QUALITY_FLOOR = 0.8
CHAMPION_VERSION = "5"
CHALLENGER_VERSION = "6"
