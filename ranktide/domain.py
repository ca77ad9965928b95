"""Key columns and operational constants for chart collection."""

# Identifies a video in a market: the grouping key for every history and lifecycle.
VIDEO_REGION_KEY = ("id", "region_code")
# Identifies a snapshot: one market's chart at a point in time.
SNAPSHOT_KEY = ("region_code", "fetch_timestamp")
# Identifies a video in a snapshot. The history may contain duplicates on this key.
OBSERVATION_KEY = ("id", "region_code", "fetch_timestamp")
# Identifies a video in a market on a given day.
VIDEO_REGION_DAY_KEY = ("id", "region_code", "fetch_date")

# Required markets, record count of a complete chart, and snapshot interval in hours.
EXPECTED_MARKETS = ("CA", "GB", "IN", "US")
EXPECTED_RECORDS = 100
WINDOW_HOURS = 6

# Fallback category name for videos with no known category.
UNKNOWN_CATEGORY = "Unknown"
