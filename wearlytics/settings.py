"""Platform constants: thresholds and ranges that results depend on.

The values below are the platform's published settings; changing them
changes results.  Operators take them as keyword arguments with these
defaults.
"""

NS_PER_US = 1_000
NS_PER_MS = 1_000_000
NS_PER_S = 1_000_000_000
NS_PER_MIN = 60 * NS_PER_S
NS_PER_DAY = 86_400 * NS_PER_S

# Energy: successive accelerometer samples form a step only when they are
# strictly less than half a second apart.
MAX_STEP_GAP_NS = 500_000_000
# Energy windows: (label, width in ns, a window is kept when it holds more
# than this many steps).
ENERGY_5S = ("5s", 5 * NS_PER_S, 200)
ENERGY_1MIN = ("1min", NS_PER_MIN, 2000)

# Motion files: a repeated sample time inside one file is moved this many
# nanoseconds later until every time in the file differs.
NUDGE_NS = 123_456

# Heartbeat files: beat times are rebuilt by adding intervals while the
# recorded gap to the previous sample stays under three seconds.
RR_MAX_GAP_NS = 3 * NS_PER_S
# Heart-rate variability is measured over windows of this width.
HRV_WINDOW_NS = 5 * NS_PER_MIN

# Store writer: points are written in balanced chunks of at most this size.
WRITE_BATCH_SIZE = 5000

# Plausible value ranges, inclusive on both ends; values strictly outside
# are outliers.  signal -> [(field, low, high)].
RANGES = {
    "rr": [("rr_ms", 300.0, 2000.0)],
    "accelerometer": [("x_acm", -2.0, 2.0), ("y_acm", -2.0, 2.0), ("z_acm", -2.0, 2.0)],
    "gyroscope": [("x_gyro", -500.0, 500.0), ("y_gyro", -500.0, 500.0), ("z_gyro", -500.0, 500.0)],
}

# Stored signal tables: signal -> (table name, value fields).
SIGNAL_TABLES = {
    "rr": ("rr_intervals", ["rr_ms"]),
    "accelerometer": ("accelerometer", ["x_acm", "y_acm", "z_acm", "sensibility"]),
    "gyroscope": ("gyroscope", ["x_gyro", "y_gyro", "z_gyro"]),
}

# The lasting store holds all signals in one set of value columns: signal -> {field: column}.
STORE_FIELDS = {
    "rr": {"rr_ms": "rr_ms"},
    "accelerometer": {"x_acm": "x", "y_acm": "y", "z_acm": "z", "sensibility": "sensibility"},
    "gyroscope": {"x_gyro": "x", "y_gyro": "y", "z_gyro": "z"},
}

# Envelope types and the number of space-separated tokens in a full sample.
SAMPLE_TOKENS = {"RrInterval": 2, "MotionAccelerometer": 5, "MotionGyroscope": 4}
KIND_OF_TYPE = {"RrInterval": "rr", "MotionAccelerometer": "accelerometer", "MotionGyroscope": "gyroscope"}

# Container monitoring: the time-series database's container name.
TSDB_CONTAINER = "timeseries-db"
USAGE_WINDOW_NS = 5 * NS_PER_MIN
