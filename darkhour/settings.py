"""Defaults for the label definition and the collection schedule."""

# Minimum number of customers without power for a county-hour to be labelled as an outage.
OUTAGE_THRESHOLD = 100
BLOCK_MINUTES = 60

# National positive label rate in the reference series.
CLIMATOLOGY_RATE = 0.136

# Area names with this prefix identify the record's county directly.
COUNTY_TAG = "FIPS:"

# Streaming collection runs every 15 minutes. Scheduled collection is audited against an hourly
# cadence, and a gap is reported once a pass is overdue by half an interval.
LOOP_MINUTES = 15
PASS_INTERVAL_MINUTES = 60
GAP_TOLERANCE = 0.5

# Default partition count for live tables keyed by utility or collector. Each micro-batch rewrites
# the partitions containing its keys, so large tables should use a much higher value.
KEY_BUCKETS = 16

# Maximum amount of data a streaming job reads from each landing directory per micro-batch.
BATCH_MEGABYTES = 8192.0

# Loads written per day by streaming collection. Also a store's compaction interval and change feed batch size.
LOADS_PER_DAY = 24 * 60 // LOOP_MINUTES
